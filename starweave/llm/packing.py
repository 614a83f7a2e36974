"""Sending very many hashes between tasks as packed arrays.

A shuffle of one row per hash costs far more than the hashes themselves. Here each
task sorts its hashes and sends one record per bucket, a bucket being the hashes
that start with the same bits; the task that receives a bucket has all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starweave.llm.words import mix

BUCKETS_PER_PARTITION = 2
MAX_BITS = 20

#: ``bucket`` is negative for what the sending task has decided: ``a`` has row numbers, ``b`` positions.
PACKED = "bucket int, a binary, b binary, c binary, d binary"
_PACKED = pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in "abcd"]])


def bucket_bits(partitions: int, most: int = MAX_BITS) -> int:
    """Leading bits that give several buckets to each partition."""
    return min(most, (BUCKETS_PER_PARTITION * partitions - 1).bit_length())


def deal(bits: int, decided: tuple[np.ndarray, np.ndarray], groups: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Pack arrays into one record per bucket, which is the first ``bits`` of the hashes.

    Each group starts with its hashes in rising order; the arrays after them go along.
    """
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    columns = []
    for hashes, *others in groups:
        cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        columns += [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (hashes, *others)]
    columns += [[b""] * (1 << bits)] * (4 - len(columns))
    rows = zip(range(1 << bits), *columns)
    kept = [r for r in rows if any(r[1:])]
    if len(decided[0]):
        spread = int(decided[0][0]) % (1 << bits)  # else one task would get them all
        kept.append((-1 - spread, decided[0].tobytes(), decided[1].tobytes(), b"", b""))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), _PACKED)], schema=_PACKED) if kept else pa.RecordBatch.from_pylist([], schema=_PACKED)


def gather(batches: Iterator[pa.RecordBatch], kinds: tuple[type, ...]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The arrays of each bucket in this partition, put together."""
    held: dict[int, list[list[np.ndarray]]] = defaultdict(lambda: [[] for _ in kinds])
    for batch in batches:
        for bucket, *packed in zip(*[c.to_pylist() for c in batch.columns]):
            if bucket < 0:
                yield -1, [np.frombuffer(packed[0], np.int64), np.frombuffer(packed[1], np.int32)]
                continue
            for into, data, kind in zip(held[bucket], packed, kinds):
                into.append(np.frombuffer(data, kind))
    for bucket in list(held):
        yield bucket, [np.concatenate(parts) for parts in held.pop(bucket)]


def by_row(bits: int, found: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Pack arrays of row numbers and places, a bucket having all places of its rows."""
    rows, places = [np.concatenate([np.zeros(0, k), *[f[i] for f in found]]).astype(k) for i, k in enumerate((np.int64, np.int32))]
    code = mix(rows.view(np.uint64))
    order = np.argsort(code)
    return deal(bits, (rows[:0], places[:0]), [[code[order], rows[order], places[order]]])
