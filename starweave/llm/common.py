"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.storage import materialize

SMALL_ROWS = 500_000
SMALL_LIST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_ROWS, ints: str | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` narrow rows.

    ``ints`` names a column of int arrays, which may hold ``SMALL_LIST_BYTES`` in all.
    Give it a stored table, as it is counted. Above the bound the join is left to
    Spark, which shuffles both sides and splits skewed keys.
    """
    listed = F.coalesce(F.sum(F.size(ints).cast("long")), F.lit(0)) if ints else F.lit(0)
    rows, held = df.agg(F.count("*"), listed).first()
    return F.broadcast(df) if rows <= max_rows and 4 * held <= SMALL_LIST_BYTES else df


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most so many rows at once to Python in the jobs that run meanwhile.

    An executor holds a batch of whole texts several times over, in the JVM and in Python.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(key))
    spark.conf.set(key, min(before, rows) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checksum_part(id_column: str, parts: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; a null id gives 0.

    Splits rows for training and testing alike in every run and engine.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts, F.lit(0)).cast("int")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_unique_ids(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row`` and ``text`` of each document, plus its id, with ``row`` unique and in id order.

    The id itself serves where it is unique, as it should be. Otherwise rows are
    numbered by id and text, null ids last, in a stored copy.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    repeated = rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1 or id is null")
    if repeated.isEmpty():
        return rows.withColumn("row", F.col("id").cast("long"))
    order = [F.asc_nulls_last("id"), F.asc_nulls_last("text")]
    dealt = rows.repartitionByRange(shuffle_partitions(documents), *order).sortWithinPartitions(*order)
    return materialize(dealt.withColumn("row", F.monotonically_increasing_id()), "documents")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the greatest ``n``, whole size classes of them and at most ``most`` rows.

    Needs no sort: the least count is found from a histogram of a few hundred classes.
    """
    size = F.floor(F.log2("n") * 8).cast("int").alias("size")
    least, held = None, 0
    for row in sorted(counts.groupBy(size).agg(F.count("*").alias("rows"), F.min("n").alias("least")).collect(), reverse=True):
        held += row["rows"]
        if held > most:
            break
        least = row["least"]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)
