"""Type 2 slowly changing dimension merge, set-based.

Rules for each incoming row, applied in (day, sequence) order per natural key:

1. hash the tracked attributes;
2. if the key's current version has that hash, nothing changes (even when
   untracked attributes differ);
3. otherwise the current version, if any, expires the day before the row's day;
4. a new version starts on the row's day and stays open (9999-12-31).

Instead of one probe-update-insert per row, the current versions of the touched
keys are unioned with the batch and compared with ``lag`` per key: a row starts a
version exactly when its hash differs from the previous row's, because a row that
changed nothing carries the current version's hash. ``lead`` over the starting
rows closes each version. Many days can be merged in one pass with the same
result as merging them one day at a time, which is what lets a replay of every
extract day run as one job. The batch is reduced to distinct rows first, so a
key's window holds at most one row per day and sequence value; its size is
bounded by the number of extract days, not by how often a row was re-sent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import row_hash
from starweave.operators.keys import assign_keys, max_key
from starweave.plans.storage import materialize
from starweave.specs import OPEN_END


@dataclass
class Scd2Result:
    """``dimension``: every version after the merge. ``outcomes``: one row per
    distinct batch row with ``started`` (it opened a version) and ``expired``
    (the version it opened closed an earlier one). ``batch_rows``: the distinct
    batch rows that were merged."""

    dimension: DataFrame
    outcomes: DataFrame
    batch_rows: DataFrame | None = None


def scd2_merge(
    dim: DataFrame | None,
    batch: DataFrame,
    key: str,
    surrogate: str,
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    day_col: str = "file_date",
    sequence: str | None = None,
    key_dtype: str = "int",
) -> Scd2Result:
    """Merge ``batch`` (rows with ``key``, ``day_col`` and the attributes) into ``dim``.

    ``dim`` holds ``surrogate``, ``key``, the attributes and the version columns
    (``effective_date``, ``expiry_date``, ``is_current``, ``row_hash``); ``None``
    means an empty dimension. Several rows of one key on one day apply in
    ``sequence`` order (the hash when no sequence column is given, which keeps
    the result independent of arrival order); each but the last then closes on
    the day before it starts.
    """
    attrs = [*tracked, *carried]
    seq = sequence or "row_hash"
    rows = batch.select(key, day_col, *attrs, *([sequence] if sequence else [])).distinct()
    rows = rows.withColumn("row_hash", row_hash(*tracked)).select(
        key,
        F.col(day_col).alias("_day"),
        *attrs,
        "row_hash",
        F.col(seq).cast("string").alias("_seq"),
        F.lit(False).alias("_seed"),
    )

    if dim is not None:
        # a batch is often far smaller than the dimension; once written its size is known, and
        # Spark can broadcast it instead of moving every version
        rows = materialize(rows, "batch")
        current = dim.where(F.col("is_current"))
        seed = current.join(rows.select(key).distinct(), key, "left_semi").select(
            key,
            F.col("effective_date").alias("_day"),
            *[F.lit(None).cast(rows.schema[a].dataType).alias(a) for a in attrs],
            "row_hash",
            F.lit("").alias("_seq"),
            F.lit(True).alias("_seed"),
        )
        stream = rows.unionByName(seed)
    else:
        stream = rows

    by_key = Window.partitionBy(key).orderBy(F.col("_day"), F.col("_seed").desc(), F.col("_seq"))
    marked = stream.select(
        "*",
        F.lag("row_hash").over(by_key).alias("_prev_hash"),
    )
    marked = marked.where(~F.col("_seed")).select(
        key,
        "_day",
        *attrs,
        "row_hash",
        "_seq",
        (F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("row_hash"))).alias("started"),
        F.col("_prev_hash").isNotNull().alias("_has_prev"),
    )
    if dim is not None:
        marked = materialize(marked, "batch")
    outcomes = marked.select(
        key,
        F.col("_day").alias(day_col),
        "row_hash",
        "started",
        (F.col("started") & F.col("_has_prev")).alias("expired"),
    )

    starts = marked.where("started")
    next_start = Window.partitionBy(key).orderBy("_day", "_seq")
    versions = starts.select(
        key,
        *attrs,
        "row_hash",
        "_seq",
        F.col("_day").alias("effective_date"),
        F.lead("_day").over(next_start).alias("_next"),
    ).select(
        key,
        *attrs,
        "row_hash",
        "_seq",
        "effective_date",
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("expiry_date"),
        F.col("_next").isNull().alias("is_current"),
    )
    start_key = max_key(dim, surrogate) if dim is not None else 0
    keyed = assign_keys(versions, ["effective_date", key, "_seq"], surrogate, start_key, key_dtype).drop("_seq")
    out_cols = [surrogate, key, *attrs, "effective_date", "expiry_date", "is_current", "row_hash"]
    keyed = keyed.select(*out_cols)

    if dim is None:
        return Scd2Result(keyed, outcomes, rows)

    first_new = starts.groupBy(key).agg(F.min("_day").alias("_first_new"))
    old = dim.select(*out_cols).join(first_new, key, "left")
    closing = F.col("is_current") & F.col("_first_new").isNotNull()
    old = old.select(
        surrogate,
        key,
        *attrs,
        "effective_date",
        F.when(closing, F.date_sub("_first_new", 1)).otherwise(F.col("expiry_date")).alias("expiry_date"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "row_hash",
    )
    return Scd2Result(old.unionByName(keyed), outcomes, rows)


def snapshot_counts(old: DataFrame | None, new: DataFrame, surrogate: str, batch_rows: DataFrame) -> tuple[int, int, int]:
    """(versions inserted, versions expired, batch rows that changed nothing) of a
    merge, read from the snapshots before and after it.

    New versions are the keys above the old maximum; expired versions are the
    growth in closed versions (a closed version never reopens); every batch row
    either opened a version or changed nothing.
    """
    old_max, old_closed = 0, 0
    if old is not None:
        r = old.agg(F.max(surrogate), F.count_if(~F.col("is_current"))).first()
        old_max, old_closed = int(r[0] or 0), int(r[1] or 0)
    r = new.agg(F.count_if(F.col(surrogate) > F.lit(old_max)), F.count_if(~F.col("is_current"))).first()
    inserted, closed = int(r[0] or 0), int(r[1] or 0)
    return inserted, closed - old_closed, batch_rows.count() - inserted


def version_counts(old: DataFrame | None, new: DataFrame, surrogate: str, batch_rows: DataFrame) -> DataFrame:
    """``snapshot_counts`` per day of a merge of several: ``day``, ``ins``, ``upd`` and ``skip``.

    A version closes on the day before the one that replaces it starts.
    """
    before = max_key(old, surrogate) if old is not None else 0

    def events(rows: DataFrame, day: Column, ins: int = 0, upd: int = 0, seen: int = 0) -> DataFrame:
        return rows.select(day.alias("day"), F.lit(ins).alias("ins"), F.lit(upd).alias("upd"), F.lit(seen).alias("seen"))

    closed_by = F.date_add("expiry_date", 1)
    found = events(new.where(F.col(surrogate) > F.lit(before)), F.col("effective_date"), ins=1)
    found = found.unionByName(events(new.where(~F.col("is_current")), closed_by, upd=1))
    found = found.unionByName(events(batch_rows, F.col("_day"), seen=1))
    if old is not None:
        found = found.unionByName(events(old.where(~F.col("is_current")), closed_by, upd=-1))
    totals = found.groupBy("day").agg(F.sum("ins").alias("ins"), F.sum("upd").alias("upd"), F.sum("seen").alias("seen"))
    return totals.select("day", "ins", "upd", (F.col("seen") - F.col("ins")).alias("skip"))


def as_of(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: effective_date <= day <= expiry_date.

    A version closed the day before it started (two changes on one day) is valid
    on no date, so at most one version per key is returned.
    """
    d = F.lit(day) if not hasattr(day, "_jc") else day
    return dim.where((F.col("effective_date") <= d) & (d <= F.col("expiry_date")))
