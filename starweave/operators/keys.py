"""Surrogate keys: dense, increasing integers after an existing maximum.

A global ``row_number()`` window runs in one task, and
``monotonically_increasing_id`` has gaps and depends on the partitioning. Instead
the rows are range-partitioned and sorted on a total order, their positions are
written once to the shared work folder (so a recomputed task cannot renumber
them), and each partition adds the row count of the partitions before it. The per-partition
counts are one row per partition, so broadcasting them is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.plans.storage import materialize


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 0,
    dtype: str = "int",
) -> DataFrame:
    """Add column ``name`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique column), so that the
    result does not depend on the partitioning and no range partition holds a
    run of equal sort keys.
    """
    cols = list(df.columns)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = materialize(
        ordered.select(
            *cols,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_pos"),
        ),
        "keys",
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    key = (F.lit(int(start)).cast("long") + F.col("_off") + local + F.lit(1)).cast(dtype)
    return tagged.join(F.broadcast(offsets), "_pid").select(*cols, key.alias(name))


def new_member_keys(
    members: DataFrame,
    existing: DataFrame | None,
    natural_key: Sequence[str],
    key_col: str,
    order_by: Sequence[str] | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Keys for members: existing members keep theirs, new ones follow the maximum.

    Returns ``members`` with ``key_col`` and ``is_new``. New members are numbered
    max + 1 .. max + m in ``order_by`` order (the natural key by default).
    """
    order_by = list(order_by or natural_key)
    if existing is None:
        new = assign_keys(members, order_by, key_col, 0, dtype)
        return new.withColumn("is_new", F.lit(True))
    known = existing.select(*natural_key, key_col)
    old = members.join(known, list(natural_key), "inner").withColumn("is_new", F.lit(False))
    fresh = members.join(known, list(natural_key), "left_anti")
    numbered = assign_keys(fresh, order_by, key_col, max_key(existing, key_col), dtype)
    return old.unionByName(numbered.withColumn("is_new", F.lit(True)))


def max_key(table: DataFrame, key_col: str) -> int:
    """Largest key in use, 0 for an empty table (one scalar to the driver)."""
    value = table.agg(F.max(key_col)).first()[0]
    return int(value or 0)
