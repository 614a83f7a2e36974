"""Words of Arrow text columns as numpy arrays.

Splitting and hashing run on the UTF-8 bytes of whole batches, so no Python
object is made per word. A word is a maximal run of word bytes; its 64-bit hash
depends only on its bytes. Words of over 256 bytes get a cryptographic hash, as long
words with equal polynomial hashes are easy to make. Texts are handled in blocks of half a megabyte, a
longer text is a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LONG_WORD = 256
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class ByteClass:
    """Which bytes make words, and whether A-Z count as a-z."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool):
        self.is_word = word_bytes
        self.fold_case = fold_case
        code = mix(np.arange(1, 257, dtype=np.uint64) * ODD) | np.uint64(1)
        if fold_case:
            code[ord("A") : ord("Z") + 1] = code[ord("a") : ord("z") + 1]
        self.code = np.where(word_bytes, code, np.uint64(0))


def _non_blank() -> np.ndarray:
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def _alphanumeric() -> np.ndarray:
    table = np.zeros(256, bool)
    table[ord("0") : ord("9") + 1] = True
    table[ord("A") : ord("Z") + 1] = True
    table[ord("a") : ord("z") + 1] = True
    table[0x80:] = True
    return table


#: Runs without ASCII white space, as written.
EXACT = ByteClass(_non_blank(), fold_case=False)
#: The same, with A-Z read as a-z.
FOLDED = ByteClass(_non_blank(), fold_case=True)
#: Runs of ASCII letters, digits and all characters beyond ASCII, A-Z read as a-z.
ALPHANUMERIC = ByteClass(_alphanumeric(), fold_case=True)


class _Powers:
    """Powers of one odd number and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, BLOCK_BYTES)
            for name, base in (("up", ODD), ("down", ODD_INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Block:
    """Words of the rows ``first_row`` to ``first_row + len(bounds) - 2`` of a column.

    ``bounds[i]`` to ``bounds[i + 1]`` are row i's words in ``hashes``; ``starts``
    and ``ends`` are byte offsets into ``data``, and ``offsets`` those of the rows.
    """

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def word_blocks(column: pa.Array, kind: ByteClass) -> Iterator[Block]:
    """Split and hash the words of every row, block by block, in row order."""
    raw, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield _split(raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row, kind)
        row = stop


def _split(data: np.ndarray, offsets: np.ndarray, first_row: int, kind: ByteClass) -> Block:
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Block(first_row, np.zeros(len(offsets), np.int64), none.astype(np.uint64), none, none, data, offsets)
    inside = kind.is_word[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    edges = offsets[:-1]
    before[edges[edges < n]] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _Powers.upto(n)
    if len(starts):
        hashes = mix(np.add.reduceat(kind.code[data] * up[:n], starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word.lower() if kind.fold_case else word, digest_size=8).digest(), "little")
    return Block(first_row, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, whatever row they are in."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])


def runs_inside_rows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` consecutive words lie in one row."""
    total = int(bounds[-1])
    ok = np.zeros(total + 1, np.int32)
    counts = np.diff(bounds) - length + 1
    rows = counts > 0
    np.add.at(ok, bounds[:-1][rows], 1)
    np.add.at(ok, bounds[:-1][rows] + counts[rows], -1)
    return np.flatnonzero(np.cumsum(ok[:total]) > 0)
