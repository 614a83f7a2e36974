"""The best documents of a whole corpus for each of many text queries.

A first pass over the texts stores, per block of documents, the posting lists of all
words that occur in queries. Once the counts over all documents are known, each block
is searched without random access: lists are read from the greatest contribution down,
every document has a lower and an upper bound of its score, and reading stops when the
documents that may be among the best have exact scores. What a task has found so far
is the bar for its next blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starweave.llm.words import ALPHANUMERIC, word_blocks
from starweave.plans.storage import materialize

POSTINGS_AT_ONCE = 1 << 19
QUERY_BYTES = 4 << 20
FIRST_READ = 32


@dataclass(frozen=True)
class Ranking:
    """BM25 in whole numbers: ``saturation`` is ten times k1, ``length_share`` a hundred times b."""

    saturation: int = 8
    length_share: int = 75

    def weight(self, documents: int, holding: int) -> int:
        """A word's weight, from all documents and those that hold it."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def impact(self, times: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
        """What a word that occurs so many times in documents of these lengths adds per unit of weight."""
        relative = 100 - self.length_share + self.length_share * lengths * documents // words
        return 1_000_000_000 * times // (1000 * times + self.saturation * relative)


@dataclass(frozen=True)
class Queries:
    """Words of all queries as sorted hashes, and each query's word numbers and repeats."""

    ids: pa.Array
    words: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, items: pa.Table) -> Queries:
        ids, texts = (c.combine_chunks() for c in items.columns)
        hashes = [b.hashes[x:y] for b in word_blocks(texts, ALPHANUMERIC) for x, y in zip(b.bounds, b.bounds[1:])]
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        return cls(ids, words, [np.unique(np.searchsorted(words, h), return_counts=True) for h in hashes])


def _posting_lists(words: np.ndarray, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per block of documents: ids in rising order, lengths, and per query word who holds it how often."""

    def pack(ids: list[pa.Array], lengths: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
        ids, length = pa.concat_arrays(ids), np.concatenate(lengths)
        order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        doc, word, times = (np.concatenate(c) for c in zip(*found))
        by_word = np.lexsort((place[doc], word))
        held, n = np.unique(word, return_counts=True)
        lists = [ids.take(pa.array(order)), length[order], held, n, place[doc][by_word], times[by_word]]
        columns = [[int((length > 0).sum())], [int(length.sum())]]
        columns += [pa.ListArray.from_arrays([0, len(x)], pa.array(x).cast(f.type.value_type)) for x, f in zip(lists, list(schema)[2:])]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, docs, held = [], [], [], 0, 0
        for batch in batches:
            for block in word_blocks(batch.column(1), ALPHANUMERIC):
                at = np.searchsorted(words, block.hashes)
                at[at == len(words)] = 0
                known = words[at] == block.hashes if len(words) else np.zeros(len(at), bool)
                pairs, times = np.unique(block.row_of_word()[known] * max(len(words), 1) + at[known], return_counts=True)
                doc, word = np.divmod(pairs, max(len(words), 1))
                ids.append(batch.column(0).slice(block.first_row, block.rows))
                lengths.append(np.diff(block.bounds))
                found.append((doc + docs, word, times))
                docs, held = docs + block.rows, held + len(pairs) + block.rows
                if held >= POSTINGS_AT_ONCE:
                    yield pack(ids, lengths, found)
                    ids, lengths, found, docs, held = [], [], [], 0, 0
        if ids:
            yield pack(ids, lengths, found)

    return run


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, most: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the ``most`` highest sums of at least ``bar``, equal ones by row, and their sums.

    Each list has rows and what they score there, greatest first. Lists are read in
    step and only onwards, ever more entries at a time.
    """
    lower = np.zeros(rows, np.int64)
    unread = np.ones((rows, len(lists)), np.int64)
    ahead = np.array([scores[0] if len(scores) else 0 for _, scores in lists], np.int64)
    start, stop = 0, FIRST_READ
    while True:
        upper = lower + unread @ ahead
        least = max(bar, int(np.partition(lower, rows - most)[rows - most])) if rows >= most else bar
        able = np.flatnonzero(upper >= least)
        if (upper[able] == lower[able]).all():
            best = able[np.lexsort((able, -lower[able]))][:most]
            return best, lower[best]
        for i, (held, scores) in enumerate(lists):
            lower[held[start:stop]] += scores[start:stop]
            unread[held[start:stop], i] = 0
            ahead[i] = scores[stop] if stop < len(scores) else 0
        start, stop = stop, 4 * stop


def _search(queries, weights: np.ndarray, counts: tuple[int, int], how: Ranking, most: int, schema: pa.Schema):
    """The best documents of this task's blocks for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = queries.value.wanted
        best: list[list] = [[] for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, *lists = (batch.column(i)[row].values for i in range(2, 8))
                length, word, n, doc, times = (x.to_numpy().astype(np.int64) for x in lists)
                impact = how.impact(times, length[doc], *counts)
                order = np.lexsort((-impact, np.repeat(word, n)))
                ends = np.cumsum(n)
                doc, impact = np.split(doc[order], ends[:-1]), np.split(impact[order], ends[:-1])
                for i, (terms, repeats) in enumerate(wanted):
                    at = np.searchsorted(word, terms)
                    held = [(a, w) for a, t, w in zip(at.tolist(), terms.tolist(), (repeats * weights[terms]).tolist()) if w and a < len(word) and word[a] == t]
                    bar = best[i][-1][0] if len(best[i]) == most else 1
                    if held:
                        rows, scores = best_rows([(doc[a], w * impact[a]) for a, w in held], len(length), most, bar)
                        best[i] += zip(scores.tolist(), ids.take(pa.array(rows)).to_pylist())
                        best[i] = sorted(best[i], key=lambda r: (-r[0], r[1] is None, r[1]))[:most]
        rows = [(i, *r) for i, found in enumerate(best) for r in found]
        item, score, doc = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((item, doc, score), schema)], schema=schema)

    return run


def _search_lot(documents: DataFrame, items: DataFrame, most: int, how: Ranking) -> DataFrame:
    spark, (id_field, _) = documents.sparkSession, documents.schema.fields
    queries = Queries.read(items.toArrow())
    doc_type, spark_type = to_arrow_type(id_field.dataType), id_field.dataType.simpleString()
    listed = [("ids", doc_type), ("length", pa.int32()), ("word", pa.int32()), ("holding", pa.int32()), ("doc", pa.int32()), ("times", pa.int32())]
    schema = pa.schema([("documents", pa.int64()), ("words", pa.int64()), *[(c, pa.list_(t)) for c, t in listed]])
    stored = f"documents long, words long, ids array<{spark_type}>, " + ", ".join(f"{c} array<int>" for c, _ in listed[1:])
    index = materialize(documents.mapInArrow(_posting_lists(queries.words, schema), stored), "search")

    counts = tuple(index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first())
    each = index.select(F.explode(F.arrays_zip("word", "holding")).alias("w")).groupBy("w.word").agg(F.sum("w.holding").alias("n"))
    weights = np.zeros(len(queries.words), np.int64)
    for word, n in each.collect():
        weights[word] = how.weight(counts[0], n)

    found = pa.schema([("item", pa.int32()), ("doc", doc_type), ("score", pa.int64())])
    search = _search(spark.sparkContext.broadcast(queries), weights, counts, how, most, found)
    rows = index.mapInArrow(search, f"item int, doc {spark_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(queries.ids.to_pylist())), f"item int, item_id {items.schema[0].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    most: int = 10,
    how: Ranking = Ranking(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The ``most`` highest-scoring documents of each item, as item_id, rank, doc_id and score.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as a-z.
    Equal scores rank by id, null ids last. Null and empty texts have no words: such a
    document is never found and such an item finds nothing. Repeated rows count as rows
    of their own. ``items`` are held in memory up to 4 MB of text at once; more of them
    are searched in several lots, each of which reads the documents again.
    """
    documents = documents.select(F.col(id_column), F.col(text_column))
    items = items.select(F.col(item_column), F.col(text_column))
    size = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    lots = -(-size // QUERY_BYTES) or 1
    lot = F.pmod(F.xxhash64(item_column, text_column), F.lit(lots))
    return reduce(DataFrame.union, [_search_lot(documents, items.where(lot == i), most, how) for i in range(lots)])
