"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet`` and
its companions, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starweave.llm.decontaminate import contamination
from starweave.llm.exact_dedup import exact_duplicates
from starweave.llm.jaccard_join import Similarity, similar_documents
from starweave.llm.mixture import mix_sources
from starweave.llm.ngram_lm import score_texts
from starweave.llm.pii import personal_data
from starweave.llm.quality import score_quality
from starweave.llm.ranked_search import search_documents
from starweave.llm.repeats import remove_repeats
from starweave.llm.shards import shard_table
from starweave.llm.token_counts import count_tokens
from starweave.llm.web_archive import archive_pages
from starweave.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 % of their four-word shingles."""
    return similar_documents(_table(spark, folder, "documents"), Similarity(words=4, share=85))


def sixteen_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    return shard_table(_table(spark, folder, "documents"), shards=16)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus with sources weighted 3, 1, 2 in turn."""
    return mix_sources(_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learnt from two thirds of the labels."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words covered by passages of 20 words that occur earlier."""
    return remove_repeats(_table(spark, folder, "documents"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of its equal texts that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all texts under a model of four fifths of them."""
    return score_texts(_table(spark, folder, "documents"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per web page: what its record in the written archives holds."""
    return archive_pages(_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 greatest principal components."""
    return whiten(_table(spark, folder, "embeddings"), components=32)
