"""Reading feeds as streams and keeping per-micro-batch state tables.

The raw feeds are Parquet files, or folders of them, side by side. Several feeds can be read as one stream: each
row carries its table name, file date and, in a column named after its table, a
struct with its declared columns, so one ``foreachBatch`` sees all feeds of a
micro-batch together.

What a stream remembers per key (an order's latest row, a line's first) is the state of
Spark's own streaming aggregations, kept in the query's checkpoint. ``foreachBatch`` only
writes results: the rows that a micro-batch changed go to a folder of its epoch
(``EpochAppend``), tables that are rewritten whole get a snapshot (``EpochState``). A
redelivered micro-batch writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.plans.storage import COMPRESSION, list_dirs, path_exists
from starweave.sources.raw import raw_path
from starweave.specs import RAW_SCHEMAS


def feed_stream(spark: SparkSession, raw_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One raw feed read as a stream with its declared schema.

    Its files are those of ``raw_path``, as in batch reads; ``max_files`` caps the
    files per micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(raw_path(raw_dir, name))


def tagged_feed_stream(spark: SparkSession, raw_dir: str, names: Sequence[str], max_files: int | None = None) -> DataFrame:
    """Several feeds as one stream: ``table``, ``file_date`` and one struct column per feed."""
    parts = []
    for name in names:
        s = feed_stream(spark, raw_dir, name, max_files)
        cols = [F.lit(name).alias("table"), F.col("file_date")]
        for other in names:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in s.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(_struct_type(other)).alias(other))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _struct_type(name: str):
    return RAW_SCHEMAS[name]


def rows_of(batch: DataFrame, name: str) -> DataFrame:
    """The rows of one feed in a tagged micro-batch, with their declared columns."""
    return batch.where(F.col("table") == name).select(f"{name}.*")


class EpochState:
    """A table kept as one snapshot per micro-batch epoch under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _epochs(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.path):
            if d.startswith("e") and path_exists(self.spark, f"{self.path}/{d}/_SUCCESS"):
                out.append(int(d[1:]))
        return sorted(out)

    def committed(self, epoch: int) -> bool:
        return epoch in self._epochs()

    def before(self, epoch: int) -> DataFrame | None:
        older = [e for e in self._epochs() if e < epoch]
        return self.spark.read.parquet(f"{self.path}/e{older[-1]:09d}") if older else None

    def latest(self) -> DataFrame | None:
        epochs = self._epochs()
        return self.spark.read.parquet(f"{self.path}/e{epochs[-1]:09d}") if epochs else None

    def write(self, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.path}/e{epoch:09d}")

    def write_next(self, df: DataFrame) -> None:
        """Write a snapshot after the newest one, which ``df`` may read."""
        epochs = self._epochs()
        self.write(epochs[-1] + 1 if epochs else 0, df)


class EpochAppend:
    """An append-only table written as one folder per epoch (rewritten on redelivery)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, epoch: int, df: DataFrame, *partition_by: str) -> None:
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        writer.partitionBy(*partition_by).parquet(f"{self.path}/epoch={epoch}")

    def has(self, epoch: int) -> bool:
        return path_exists(self.spark, f"{self.path}/epoch={epoch}/_SUCCESS")

    def read(self) -> DataFrame | None:
        if not list_dirs(self.spark, self.path):
            return None
        return self.spark.read.option("basePath", self.path).parquet(self.path).drop("epoch")

    def rows(self, schema: T.StructType | str) -> DataFrame:
        """All rows with their ``epoch``, read with a given schema; none if nothing was written."""
        if not list_dirs(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", self.path).schema(schema).parquet(self.path)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Progress and keyed state are kept in ``checkpoint``; running again resumes after the
    last committed micro-batch. A stream that aggregates needs the mode ``update``:
    ``on_batch`` then gets the groups that changed, and should use them in one action, as
    each further one would aggregate anew.
    """
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
