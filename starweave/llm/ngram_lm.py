"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Counts of word pairs are rounded down to powers of two, and a pair of level j is stored
as the j keys (pair, 1) to (pair, j). Rounding down keeps the chances of all words that
can follow another at 1 or less in sum. A Bloom filter that grows with the corpus holds
the keys of all pairs; a pair's count is read back by asking for its keys until one
is missing. Tasks get a copy of the filter, or of one part after another where it is
too large for that. Pair estimates are mixed with the smoothed frequency of the word,
for which word counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.common import checksum_part, most_frequent, python_batches, shuffle_partitions, with_unique_ids
from starweave.llm.packing import PACKED, bucket_bits, deal, gather
from starweave.llm.words import FOLDED, Block, mix, word_blocks
from starweave.plans.storage import materialize

#: of the filter, as much as a task holds at once
PART_BYTES = 96 << 20
PROBES = 6
COMMON_WORDS = 1 << 20
PAIR_SHARE = 0.4
WORDS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 1_000

END = np.uint64(0x454E44)
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Words of each row followed by one end token, and the bounds of the rows."""
    return np.insert(block.hashes, block.bounds[1:], END), block.bounds + np.arange(len(block.bounds))


def pairs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's predecessor, the end token before the first, and the hash of both."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[bounds[:-1]] = END
    return before, mix(before * _NEXT + words)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _in_lots(batches: Iterator[pa.RecordBatch], keys: Callable[[Block], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held: list[np.ndarray] = []
    for batch in batches:
        for block in word_blocks(batch.column(0), FOLDED):
            held.append(keys(block))
            if sum(map(len, held)) >= WORDS_AT_ONCE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, n in _in_lots(batches, lambda b: tokens(b)[0]):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _pair_counts(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _in_lots(batches, lambda b: pairs(*tokens(b))[1]):
            yield deal(bits, nothing, [[keys, n.astype(np.uint32)]])

    return run


def _positions(keys: np.ndarray, level: int, probe: int, sizes: np.ndarray | np.uint64) -> np.ndarray:
    """Bit of a key's probe in a stretch of so many bits."""
    code = mix(keys ^ np.uint64(((level * PROBES + probe + 1) * int(_NEXT)) & 0xFFFFFFFFFFFFFFFF))
    return ((code >> np.uint64(32)) * sizes) >> np.uint64(32)


def _filter_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of the filter that holds all pairs of a bucket, as long as they need."""
    for bucket, arrays in gather(batches, (np.uint64, np.uint32)):
        keys, n = _counted(arrays[0], arrays[1].astype(np.int64))
        levels = np.log2(n).astype(np.int64) + 1
        size = 8 * int(levels.sum() * PROBES / np.log(2) / 8 + 1)
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            held = keys[levels >= level]
            for probe in range(PROBES):
                bits[_positions(held, level, probe, np.uint64(size))] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([size // 8]), pa.array([packed])], ["bucket", "bytes", "stretch"])


@dataclass
class PairFilter:
    """Stretches of the filter for the buckets ``first`` to ``end - 1`` of all ``2**bits``."""

    bits: int
    first: int
    end: int
    starts: np.ndarray
    sizes: np.ndarray
    data: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether a pair belongs to these buckets."""
        bucket = keys >> np.uint64(64 - self.bits)
        return (bucket >= self.first) & (bucket < self.end)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Rounded count of each pair of these buckets, by asking for its keys level by level."""
        bucket = (keys >> np.uint64(64 - self.bits)).astype(np.int64) - self.first
        found, left = np.zeros(len(keys)), np.arange(len(keys))
        for level in range(1, 64):
            for probe in range(PROBES):
                at = self.starts[bucket[left]] + _positions(keys[left], level, probe, self.sizes[bucket[left]])
                left = left[(self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            if not len(left):
                break
            found[left] = 2.0 ** (level - 1)
        return found


def filter_parts(stretches: DataFrame, bits: int) -> Iterator[PairFilter]:
    """The stored stretches, in parts of at most ``PART_BYTES`` or one stretch."""
    sizes = np.ones(1 << bits, np.int64)  # a bucket without pairs has an empty byte
    for row in stretches.select("bucket", "bytes").collect():
        sizes[row["bucket"]] = row["bytes"]
    first = 0
    while first < len(sizes):
        end = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), PART_BYTES, "right")))
        ends = np.cumsum(sizes[first:end])
        starts = ends - sizes[first:end]
        data = np.zeros(ends[-1], np.uint8)
        for row in stretches.where(F.col("bucket").between(first, end - 1)).select("bucket", "stretch").toLocalIterator():
            at = starts[row["bucket"] - first]
            data[at : at + len(row["stretch"])] = np.frombuffer(row["stretch"], np.uint8)
        yield PairFilter(bits, first, end, (8 * starts).astype(np.uint64), (8 * sizes[first:end]).astype(np.uint64), data)
        first = end


@dataclass
class WordModel:
    """Counts of common words, in the order of their hashes, and the totals of all."""

    words: np.ndarray
    counts: np.ndarray
    all_tokens: int
    distinct_tokens: int

    @property
    def log_total(self) -> float:
        return float(np.log10(self.all_tokens + 0.5 * (self.distinct_tokens + 1)))

    def count(self, words: np.ndarray) -> np.ndarray:
        """Count of each common word; 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == words, self.counts[at], 0)


def count_words(texts: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of single words of a text column, and the stored counts of all words."""
    counts = materialize(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = most_frequent(counts, COMMON_WORDS).toArrow()
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return WordModel(words[order], common["n"].to_numpy()[order], *totals), counts


def count_pairs(texts: DataFrame) -> Iterator[PairFilter]:
    """The filter of all word pairs of a text column, part by part."""
    partitions = shuffle_partitions(texts)
    bits = bucket_bits(partitions, most=16)
    packed = texts.mapInArrow(_pair_counts(bits), PACKED).repartition(partitions, "bucket")
    return filter_parts(materialize(packed.mapInArrow(_filter_stretches, "bucket int, bytes long, stretch binary"), "lm"), bits)


_SCORED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_common", T.LongType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.LongType())),
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("word", T.ArrayType(T.LongType())),
        T.StructField("before", T.ArrayType(T.LongType())),
        T.StructField("together", T.ArrayType(T.LongType())),
    ]
)


def _score_common(text: Column, shared_words, shared_pairs) -> Column:
    """Log-probabilities of a text's common words, and its other words with their numbers.

    ``score`` covers the pairs of two common words in this part of the filter; its
    other pairs are listed as ``word``, ``before`` and ten times their count
    (``together``). The first part also brings all that concerns single words.
    """

    @F.arrow_udf(_SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model: WordModel = shared_words.value
        part: PairFilter = shared_pairs.value
        total = 10**model.log_total
        for texts in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            rare: list[np.ndarray] = []
            times: list[np.ndarray] = []
            open_pairs: list[list[np.ndarray]] = [[], [], []]
            for block in word_blocks(texts, FOLDED):
                words, bounds = tokens(block)
                before, keys = pairs(words, bounds)
                here = part.holds(keys)
                needed = here | (part.first == 0)
                needed[:-1] |= here[1:]
                n = np.zeros(len(words), np.int64)
                n[needed] = model.count(words[needed])
                before_n = np.concatenate([model.count(before[:1]), n[:-1]])
                known = (n > 0) & (part.first == 0)
                alone = (n + 0.5) / total
                base = np.where(known, np.log10(alone), 0.0)
                held = np.zeros(len(words))
                both = (n > 0) & (before_n > 0)
                at = np.flatnonzero(here & both)
                held[at] = np.log10(_mixed(alone[at], before_n[at], part.count(keys[at])))
                at = np.flatnonzero(here & ~both)
                together = np.rint(10 * part.count(keys[at])).astype(np.int64)
                for into, what in zip(open_pairs, (words[at].view(np.int64), before[at].view(np.int64), together)):
                    into += np.split(what, np.searchsorted(at, bounds[1:-1]))
                for into, what in zip(columns, (np.diff(bounds) * (part.first == 0), *[np.add.reduceat(v, bounds[:-1]) for v in (known.astype(np.int64), base, held)])):
                    into.append(what)
                unknown = np.flatnonzero((n == 0) & (part.first == 0))
                for row in np.split(words[unknown], np.searchsorted(unknown, bounds[1:-1])):
                    found, count = np.unique(row, return_counts=True)
                    rare.append(found.view(np.int64))
                    times.append(count)
            lists = [_lists(x) for x in (rare, times, *open_pairs)]
            kinds = (np.int64, np.int64, np.float64, np.float64)
            yield pa.StructArray.from_arrays([*[pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k)) for c, k in zip(columns, kinds)], *lists], _SCORED.names)

    return score(text)


def _mixed(alone: np.ndarray, before_n: np.ndarray, pair_n: np.ndarray) -> np.ndarray:
    """Probability of words from their smoothed frequency and the counts of their predecessor and pair."""
    follows = np.minimum(pair_n / np.maximum(before_n, 1), 1.0)
    return np.where(before_n > 0, PAIR_SHARE * follows + (1 - PAIR_SHARE) * alone, alone)


def _score_rare(columns: list[str], shared_words) -> Column:
    """Log-probability of a row's listed pairs, given the counts of its rare words."""

    @F.arrow_udf(T.DoubleType())
    def score(word: pa.Array, before: pa.Array, together: pa.Array, found: pa.Array, times: pa.Array) -> pa.Array:
        model: WordModel = shared_words.value
        flat = lambda a: a.flatten().to_numpy(zero_copy_only=False)
        rare, at = np.unique(flat(found).astype(np.int64).view(np.uint64), return_index=True)
        known = WordModel(rare, flat(times).astype(np.int64)[at], 0, 0)
        n, before_n = [np.maximum(model.count(w), known.count(w)) for w in (flat(c).astype(np.int64).view(np.uint64) for c in (word, before))]
        parts = np.log10(_mixed((n + 0.5) / 10**model.log_total, before_n, flat(together) / 10))
        row = np.repeat(np.arange(len(word)), word.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array(np.bincount(row, parts, len(word)).astype(float))

    return score(*columns)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def score_texts(documents: DataFrame, folds: int = 5, held_out_fold: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its log10 probability under single words (``base_score``) and under the model.

    The model learns from all documents outside the held-out fold. Words too rare for
    the table that every task holds get their exact counts by a join, and their pairs
    are scored after it. A null or empty text is one end token. A null id counts to
    fold 0; rows that repeat an id are scored one by one.
    """
    rows = with_unique_ids(documents, id_column, text_column).withColumn("held_out", checksum_part("id", folds) == held_out_fold)
    learnt = rows.where(~F.col("held_out")).select("text")
    share = documents.sparkSession.sparkContext.broadcast
    parts = []
    with python_batches(documents.sparkSession, TEXTS_AT_ONCE):
        model, counts = count_words(learnt)
        words = share(model)
        for part in count_pairs(learnt):
            held = share(part)
            scored = rows.select("row", "id", "held_out", _score_common(F.col("text"), words, held).alias("s"))
            parts.append(materialize(scored.select("row", "id", "held_out", "s.*"), "lm"))
            held.unpersist()
    scored = reduce(DataFrame.union, parts)
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    seen = F.coalesce("n", F.lit(0))
    rest = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_rare"),
            F.sum(F.col("times") * (F.log10(seen + 0.5) - F.lit(model.log_total))).alias("more"),
            F.collect_list(F.when(seen > 0, F.struct("word", "n"))).alias("found"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_common", "base", "score")]
    once = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_rare", "more")]
    open_pairs = _score_rare(["word", "before", "together", "found.word", "found.n"], words)
    return (
        scored.join(rest, "row", "left")
        .withColumn("score", F.col("score") + open_pairs)
        .groupBy("row", "id", "held_out")
        .agg(*sums, *once)
        .select(
            F.col("id").alias(id_column),
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.col("n_rare")).alias("n_known"),
            F.lit(model.all_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("more")).alias("base_score"),
            "score",
        )
    )
