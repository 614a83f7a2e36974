"""Removing passages that occur earlier in the corpus.

A passage is a window of consecutive words. Every window holds one whole block of
half its length that starts at a multiple of that length, so these fixed blocks
are indexed and every rolling block of the corpus probes them. Blocks found twice
are extended to the windows around them, and of each window's occurrences all but
the first are removed.

Blocks and windows travel as packed arrays of hashes, dealt by hash. What a task
can decide by itself is not sent, so a passage that very many documents share
travels once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.common import broadcast_if_small, shuffle_partitions, with_unique_ids
from starweave.llm.packing import PACKED, bucket_bits, by_row, deal, gather
from starweave.llm.words import EXACT, rolling, word_blocks
from starweave.plans.storage import materialize

WORDS_AT_ONCE = 2_000_000
_PLACES = pa.schema([("row", pa.int64()), ("places", pa.list_(pa.int32()))])


def _lists(window: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One record per row number with its places in order, or with the stretches that windows there cover.

    A stretch is its first word and the one after its last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (_, rows, places) in gather(batches, (np.uint64, np.int64, np.int32)):
            order = np.lexsort((places, rows))
            rows, places = rows[order], places[order]
            new_row = np.concatenate([[True], rows[1:] != rows[:-1]])
            if window:
                first = new_row | np.concatenate([[True], places[1:] > places[:-1] + window])
                last = np.append(first[1:], True)
                values = np.stack([places[first], places[last] + window], axis=1).astype(np.int32).ravel()
                row_of_value = np.repeat(rows[first], 2)
            else:
                values, row_of_value = places, rows
            starts = np.flatnonzero(np.concatenate([[True], row_of_value[1:] != row_of_value[:-1]]))
            offsets = pa.array(np.append(starts, len(values)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(rows[new_row]), pa.ListArray.from_arrays(offsets, pa.array(values))], schema=_PLACES)

    return run


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _blocks(size: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack every rolling block's hash, and hash and place of the fixed blocks."""

    def pack(probes: list, hashes: list, rows: list, places: list) -> pa.RecordBatch:
        probe, key = np.sort(_joined(probes, np.uint64)), _joined(hashes, np.uint64)
        row, place = _joined(rows, np.int64), _joined(places, np.int32)
        order = np.argsort(key)
        key, row, place = key[order], row[order], place[order]
        twice = np.searchsorted(probe, key, "right") - np.searchsorted(probe, key, "left") > 1
        third = np.zeros(len(probe), bool)
        third[2:] = probe[2:] == probe[:-2]
        return deal(bits, (row[twice], place[twice]), [[probe[~third]], [key[~twice], row[~twice], place[~twice]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        words = 0
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for block in word_blocks(batch.column("text"), EXACT):
                counts = np.diff(block.bounds)
                place = np.arange(len(block.hashes)) - np.repeat(block.bounds[:-1], counts)
                whole = np.flatnonzero(place + size <= np.repeat(counts, counts))
                hashes = rolling(block.hashes, size)
                fixed = whole[place[whole] % size == 0]
                rows = ids[block.first_row + np.searchsorted(block.bounds, fixed, "right") - 1]
                for into, what in zip(held, (hashes[whole], hashes[fixed], rows, place[fixed].astype(np.int32))):
                    into.append(what)
                words += len(whole)
                if words >= WORDS_AT_ONCE:
                    yield pack(*held)
                    held, words = ([], [], [], []), 0
        if words:
            yield pack(*held)

    return run


def _repeated_blocks(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Places of fixed blocks that rolling blocks match more than once, their own match included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for bucket, arrays in gather(batches, (np.uint64, np.uint64, np.int64, np.int32)):
            if bucket >= 0:
                probe, key, row, place = arrays
                probe = np.sort(probe)
                twice = np.searchsorted(probe, key, "right") - np.searchsorted(probe, key, "left") > 1
                arrays = [row[twice], place[twice]]
            found.append(arrays)
        yield by_row(bits, found)

    return run


def _later_ones(key: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Windows by hash, row and place, and which of them are not the first of their hash."""
    order = np.lexsort((place, row, key))
    key, row, place = key[order], row[order], place[order]
    later = np.zeros(len(key), bool)
    later[1:] = key[1:] == key[:-1]
    return [key, row, place], later


def _windows(size: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack hash and place of every window around a repeated block."""
    block_size = (size + 1) // 2

    def pack(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        arrays, later = _later_ones(*[np.concatenate(h) for h in held])
        return deal(bits, (arrays[1][later], arrays[2][later]), [[a[~later] for a in arrays]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], [], []]
        windows = 0
        for batch in batches:
            ids, places = batch.column("row").to_numpy(), batch.column("places")
            offsets, values = places.offsets.to_numpy(), places.values.to_numpy()
            for block in word_blocks(batch.column("text"), EXACT):
                low, high = offsets[block.first_row], offsets[block.first_row + block.rows]
                row = np.repeat(np.arange(block.rows), np.diff(offsets[block.first_row : block.first_row + block.rows + 1]))
                start, end = block.bounds[row], block.bounds[row + 1]
                at = start + values[low:high]
                first, last = np.maximum(at + block_size - size, start), np.minimum(at, end - size)
                some = last >= first
                marks = np.zeros(len(block.hashes) + 1, np.int64)
                np.add.at(marks, first[some], 1)
                np.add.at(marks, last[some] + 1, -1)
                found = np.flatnonzero(np.cumsum(marks) > 0)
                row = np.searchsorted(block.bounds, found, "right") - 1
                held[0].append(rolling(block.hashes, size)[found])
                held[1].append(ids[block.first_row + row])
                held[2].append((found - block.bounds[row]).astype(np.int32))
                windows += len(found)
                if windows >= WORDS_AT_ONCE:
                    yield pack(held)
                    held, windows = [[], [], []], 0
        if windows:
            yield pack(held)

    return run


def _later_windows(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Places of windows whose words occur earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for bucket, arrays in gather(batches, (np.uint64, np.int64, np.int32)):
            if bucket >= 0:
                (_, row, place), later = _later_ones(*arrays)
                arrays = [row[later], place[later]]
            found.append(arrays)
        yield by_row(bits, found)

    return run


_KEPT = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
)


@F.arrow_udf(_KEPT)
def _kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Digest of the words outside the stretches removed."""
    n_words, n_removed, digests = [], [], []
    for text, stretches in zip(texts, removed):
        words = (text.as_py() or "").encode().split()
        n_words.append(len(words))
        cuts = stretches.as_py() or []
        for first, last in zip(cuts[-2::-2], cuts[::-2]):
            del words[first:last]
        n_removed.append(n_words[-1] - len(words))
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())], _KEPT.names)


def earlier_passages(rows: DataFrame, window: int) -> DataFrame:
    """Stretches of words (``removed``) of each ``row`` that occur earlier, from unique rows and texts."""
    partitions = shuffle_partitions(rows)
    bits = bucket_bits(partitions)
    texts = rows.select("row", "text")

    def exchange(packed: DataFrame, find: Callable, lists: Callable) -> DataFrame:
        found = packed.repartition(partitions, "bucket").mapInArrow(find, PACKED)
        return materialize(found.repartition(partitions, "bucket").mapInArrow(lists, "row long, places array<int>"), "repeats")

    anchors = exchange(texts.mapInArrow(_blocks((window + 1) // 2, bits), PACKED), _repeated_blocks(bits), _lists(None))
    near = texts.join(broadcast_if_small(anchors, ints="places"), "row").select("row", "text", "places")
    removed = exchange(near.mapInArrow(_windows(window, bits), PACKED), _later_windows(bits), _lists(window))
    return removed.withColumnRenamed("places", "removed")


def remove_repeats(documents: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of words, of words removed, and the digest of the rest.

    A word goes if a window of ``window`` words around it also starts earlier: in a
    document of smaller id, or before in the same one. Null texts have no words. Rows
    that share an id, or have none, count as documents in the order of their texts.
    """
    rows = with_unique_ids(documents, id_column, text_column)
    removed = broadcast_if_small(earlier_passages(rows, window), ints="removed")
    kept = rows.join(removed, "row", "left").select(F.col("id").alias(id_column), _kept("text", "removed").alias("kept"))
    return kept.select(id_column, "kept.*")
