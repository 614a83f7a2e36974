"""Turns the raw documents into a deduplicated, clean, mixed and sharded corpus.

Every stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents. ``run`` stores each stage's result before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.decontaminate import decontaminate
from starweave.llm.jaccard_join import keep_one_of_similar
from starweave.llm.mixture import repeat_for_mix
from starweave.llm.quality import keep_good
from starweave.llm.shards import assign_shards
from starweave.plans.storage import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    clean = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_for_mix(docs, weights=[3, 1, 2], share=1.5)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the number of their shard."""
    return assign_shards(docs, shards=16)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_similar),
    ("decontamination", without_benchmark),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
