"""Exact deduplication of whole texts by Grace hashing.

Rows are dealt out by text hash, and each task groups its share in an
open-addressing table that compares complete contents. A share too large for
memory is divided by further hash bits into spill files, each grouped by itself,
and again if need be. Copies within one task are merged before anything is
shuffled, so a text that a third of all rows repeat travels once per task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import shuffle_partitions
from starweave.plans.storage import materialize

TABLE_BYTES = 128 << 20
FAN_OUT_BITS = 4
OUTPUT_BYTES = 16 << 20

#: hash of the text, the text, its greatest id, its number of rows
Entry = tuple[int, str, int | None, int]
ENTRY = pa.schema([("hash", pa.int64()), ("text", pa.large_string()), ("id", pa.int64()), ("n", pa.int64())])


class ContentTable:
    """Open addressing with linear probing; equal contents share an entry."""

    def __init__(self):
        self.slots = np.full(1024, -1, np.int64)
        self.entries: list[Entry] = []
        self.bytes = 0

    def add(self, entry: Entry) -> None:
        code, text, last, n = entry
        mask = len(self.slots) - 1
        at = (code ^ (code >> 32)) & mask
        while (held := int(self.slots[at])) >= 0:
            other = self.entries[held]
            if other[0] == code and other[1] == text:
                ids = [i for i in (last, other[2]) if i is not None]
                self.entries[held] = (code, other[1], max(ids, default=None), n + other[3])
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append(entry)
        self.bytes += len(text) + 100
        if 2 * len(self.entries) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = np.full(4 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for i, (code, *_) in enumerate(self.entries):
            at = (code ^ (code >> 32)) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def group_contents(entries: Iterable[Entry], limit: int = TABLE_BYTES, depth: int = 0) -> Iterator[Entry]:
    """Merge equal contents, dividing them into spill files where they exceed ``limit``."""
    table, entries = ContentTable(), iter(entries)
    for entry in entries:
        table.add(entry)
        if table.bytes > limit and len(table.entries) > 1 and FAN_OUT_BITS * (depth + 1) <= 64:
            break
    else:
        yield from table.entries
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
    try:
        for entry in chain(table.entries, entries):
            bits = (entry[0] >> (FAN_OUT_BITS * depth)) & ((1 << FAN_OUT_BITS) - 1)
            pickle.dump(entry, files[bits])
        del table
        for file in files:
            file.seek(0)
            yield from group_contents(_read(file), limit, depth + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _read(file) -> Iterator[Entry]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in columns)


def _batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += len(entry[1]) + 24
        if size > OUTPUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), ENTRY, strict=True)], schema=ENTRY)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), ENTRY, strict=True)], schema=ENTRY)


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(group_contents(_entries(batches)))


def distinct_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per distinct text: ``hash``, ``text``, greatest ``id`` and number ``n`` of rows."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.xxhash64(text).alias("hash"), text.alias("text"), F.col(id_column).cast("long").alias("id"), F.lit(1).cast("long").alias("n")
    )
    schema = "hash long, text string, id long, n long"
    local = rows.mapInArrow(_merge_equal, schema)
    return local.repartition(shuffle_partitions(documents), "hash").mapInArrow(_merge_equal, schema)


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row, which row of its group of equal texts stays: the one with the greatest id.

    Null texts count as empty. A group without any id keeps none by name: its
    ``keep_id`` is null and its rows are not marked as kept. Rows that repeat id
    and text are the same row and share its verdict.
    """
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    groups = distinct_texts(documents, id_column, text_column).select(
        F.sha2("text", 256).alias("text_sha256"), F.col("id").alias("keep_id"), F.col("n").alias("group_size")
    )
    rows = documents.select(F.col(id_column), digest.alias("text_sha256"))
    return rows.join(materialize(groups, "dedup"), "text_sha256").select(
        id_column,
        "keep_id",
        "group_size",
        F.coalesce(F.col(id_column) == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )
