"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source gives its whole text as often as its
target holds it, and for the rest those documents whose hash lies below the
source's threshold. Thresholds come from sums by hash bucket: the bucket in which
a target falls is divided again, until it holds a single hash. No document is
sorted and none is moved; a smaller target always takes a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.common import broadcast_if_small
from starweave.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS, LEVELS = 12, 5  # 60 bits of hash in all
HASHES = 1 << (LEVEL_BITS * LEVELS)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. Together they
    get ``share`` of all sizes by weight, but none more than ``most`` times its own;
    the excess goes to the others by weight. A source is capped where its cap is
    below the common level times its weight, so in order of cap per weight the
    capped sources come first, and one running sum finds the level.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("place", place).withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    everyone = Window.partitionBy()
    rising = Window.orderBy("cap_per_weight", "place")
    earlier, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    levels = ranked.withColumn("cap_per_weight", F.col("cap") / F.col("weight")).withColumn(
        "level", left / F.sum("weight").over(onward)
    )
    # The first source in rising order that stays within its cap sets the level of all that follow.
    open_ones = F.when(F.col("level") <= F.col("cap_per_weight"), F.struct("cap_per_weight", "place", "level"))
    common = levels.withColumn("common", F.min(open_ones).over(everyone)["level"])
    target = F.when(F.col("common").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("common") * F.col("weight")))
    return common.select("source", "source_size", target.alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents sum to about its ``rest``.

    ``sizes`` has source, size and hash; ``budgets`` has source and rest. The sum
    misses the rest by at most half of one document, or of one group of equal
    rows, which share their hash.
    """
    done = None
    at = budgets.select("source", "rest", F.lit(0).cast("long").alias("below")).withColumnRenamed("source", "of")
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        rows = sizes.join(broadcast_if_small(at), F.col("source").eqNullSafe(F.col("of")))
        rows = rows.where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("below", shift + LEVEL_BITS))
        buckets = rows.groupBy("source", "rest", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("in_bucket"), (F.min("hash") == F.max("hash")).alias("single")
        )
        upto = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket"))
        edge = F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bucket", "upto", "in_bucket", "single")))
        found = materialize(
            buckets.withColumn("upto", upto)
            .groupBy("source", "rest")
            .agg(edge.alias("edge"))
            .select(
                "source",
                F.when(F.col("edge").isNull(), F.lit(0.0))
                .otherwise(F.col("rest") - F.col("edge.upto") + F.col("edge.in_bucket"))
                .alias("rest"),
                F.when(F.col("edge").isNull(), F.lit(HASHES)).otherwise(F.shiftleft("edge.bucket", shift)).alias("below"),
                F.coalesce("edge.single", F.lit(True)).alias("single"),
                F.coalesce("edge.in_bucket", F.lit(0)).alias("in_bucket"),
                F.lit(1 << shift).cast("long").alias("width"),
            ),
            "mixture",
        )
        take = (F.col("in_bucket") > 0) & (2 * F.col("rest") >= F.col("in_bucket"))
        ended = found.where("single" if level < LEVELS - 1 else "true").select(
            "source", (F.col("below") + F.when(take, F.col("width")).otherwise(0)).alias("threshold")
        )
        done = ended if done is None else done.unionByName(ended)
        at = found.where(~F.col("single")).select(F.col("source").alias("of"), "rest", "below")
        if level < LEVELS - 1 and at.isEmpty():
            break
    return done


def _hash(id_column: str, text_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - LEVEL_BITS * LEVELS)


def mixture_plan(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """For each source (``of``) its size, target, whole repeats and hash threshold.

    ``sizes`` is a stored table of source, size and hash.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        source_targets(totals, weights, share, most)
        .withColumn("whole", whole.cast("long"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "mixture",
    )
    thresholds = hash_thresholds(sizes.where("size > 0"), targets.where("rest > 0")).withColumnRenamed("source", "of")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    return materialize(plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "threshold"), "mixture")


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    share: float,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many of each document's words a weighted mix takes, repeats counted.

    Returns per row the id, ``size`` (words), ``source_size``, ``target`` and
    ``taken``, which is the size times a whole number of repeats of at most
    ``most`` rounded up. Null texts and texts without words have size 0. Rows
    without a source form a source of their own. Repeated rows are taken together.
    The same rows give the same mix in any order and partitioning.
    """
    sizes = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column)).alias("size"),
            _hash(id_column, text_column).alias("hash"),
        ),
        "mixture",
    )
    plan = broadcast_if_small(mixture_plan(sizes, weights, share, most))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * _repeats(F.col("hash"))).alias("taken")
    )


def _repeats(code: Column) -> Column:
    return F.col("whole") + (code < F.coalesce("threshold", F.lit(0))).cast("long")


def repeat_for_mix(
    documents: DataFrame,
    weights: list[float],
    share: float,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The documents, each as often as the mix takes it, all columns kept."""
    source = F.col(source_column).cast("string")
    sizes = documents.select(
        source.alias("source"), word_count(F.col(text_column)).alias("size"), _hash(id_column, text_column).alias("hash")
    )
    plan = mixture_plan(materialize(sizes, "mixture"), weights, share, most).select("of", "whole", "threshold")
    rows = documents.select(F.struct(*documents.columns).alias("row"), source.alias("in"), _hash(id_column, text_column).alias("hash"))
    taken = rows.join(broadcast_if_small(plan), F.col("in").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), _repeats(F.col("hash")).cast("int")))).select("row.*")
