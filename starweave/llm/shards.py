"""Cutting a corpus into shards of near-equal size without parting equal texts.

Texts are ordered by digest, equal texts form one group, and each shard is a run
of consecutive groups. The cuts are those of the smallest shard capacity for which
filling shards one after another is enough. That capacity is searched on sums by
digest prefix; only prefixes in which a cut could fall are divided further, so the
driver sees a bounded table whatever the number of texts.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.plans.storage import materialize

FIRST_DIGITS, MORE_DIGITS = 4, 1
ROWS_PER_CELL = 50_000_000


@dataclass(frozen=True)
class Span:
    """All groups whose digest starts with ``prefix``; ``whole`` if that is one group."""

    prefix: str
    size: int
    whole: bool


def text_key(text: Column) -> Column:
    """The digest by which texts are ordered and grouped; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one more for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def fill(spans: list[Span], capacity: int, divisible: bool) -> list[int]:
    """End of each shard when shards are filled in turn, as a number of spans.

    ``divisible`` lets a shard end anywhere inside a span that is not one group;
    it then ends in that span, and the next shard goes on with what is left.
    """
    ends, room, i = [], capacity, 0
    left = spans[0].size if spans else 0
    while i < len(spans):
        if left <= room:
            room -= left
            i += 1
            left = spans[i].size if i < len(spans) else 0
        else:
            if divisible and not spans[i].whole:
                left -= room
            elif room == capacity:
                return [*ends, *[i] * len(spans)]  # this span fits no shard
            ends.append(i)
            room = capacity
    return [*ends, len(spans)]


def least_capacity(spans: list[Span], shards: int, divisible: bool) -> int:
    """The smallest capacity with which ``shards`` shards hold all spans."""
    return shared_capacity([spans], shards, divisible)


def shared_capacity(parts: list[list[Span]], shards: int, divisible: bool) -> int:
    """The same for several parts of the corpus that share no shard."""
    low = max([1, *(s.size for spans in parts for s in spans if s.whole or not divisible)])
    high = max([low, *(sum(s.size for s in spans) for spans in parts)])
    while low < high:
        middle = (low + high) // 2
        if sum(len(fill(spans, middle, divisible)) for spans in parts) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def undecided(parts: list[list[Span]], shards: int) -> set[str]:
    """Prefixes of several groups in which a cut of the best partition may lie."""
    low, high = shared_capacity(parts, shards, True), shared_capacity(parts, shards, False)
    found = set()
    for spans in parts:
        early, late = fill(spans, low, False), fill(spans, high, True)
        found.update(s.prefix for s in spans if not s.whole and s.size > low)
        for shard in range(min(shards, max(len(early), len(late))) - 1):
            first = early[shard] if shard < len(early) else len(spans) - 1
            last = late[shard] if shard < len(late) else len(spans) - 1
            found.update(s.prefix for s in spans[first : last + 1] if not s.whole)
    return found


def without_largest(parts: list[list[Span]], capacity: int) -> tuple[list[list[Span]], Span | None]:
    """The parts left when a group that fills a whole shard is taken out, and that group."""
    for at, spans in enumerate(parts):
        for i, span in enumerate(spans):
            if span.whole and span.size == capacity:
                return [*parts[:at], *[p for p in (spans[:i], spans[i + 1 :]) if p], *parts[at + 1 :]], span
    return parts, None


def shard_cuts(rows: DataFrame, shards: int) -> list[str]:
    """First key of every shard but the first, for a stored table of ``key`` and ``size``.

    A group as large as the capacity has a shard of its own, and the capacity of the
    other shards is searched anew without it.
    """

    def spans(table: DataFrame, digits: int) -> list[Span]:
        sums = table.groupBy(F.substring("key", 1, digits).alias("prefix")).agg(
            F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")
        )
        return [
            Span(r["first"] if r["first"] == r["last"] else r["prefix"], r["size"], r["first"] == r["last"])
            for r in sums.collect()
        ]

    def divided(parts: list[list[Span]], open_ones: set[str]) -> list[list[Span]]:
        finer = defaultdict(list)
        for digits in sorted({len(p) for p in open_ones}):
            inside = F.substring("key", 1, digits).isin([p for p in open_ones if len(p) == digits])
            for span in spans(rows.where(inside), digits + MORE_DIGITS):
                finer[span.prefix[:digits]].append(span)
        return [[f for s in part for f in (sorted(finer[s.prefix], key=lambda x: x.prefix) if s.prefix in open_ones else [s])] for part in parts]

    parts = [p for p in [sorted(spans(rows, FIRST_DIGITS), key=lambda s: s.prefix)] if p]
    starts: list[str] = []
    while parts:
        while open_ones := undecided(parts, shards - len(starts)):
            parts = divided(parts, open_ones)
        capacity = shared_capacity(parts, shards - len(starts), False)
        rest, alone = without_largest(parts, capacity)
        if not alone:
            break
        parts = rest
        starts.append(alone.prefix)
    for part in parts:
        starts += [part[e].prefix for e in [0, *fill(part, capacity, False)[:-1]] if e < len(part)]
    return sorted(starts)[1:]


def shard_of(key: Column, cuts: list[str]) -> Column:
    """Number of the shard that holds a key."""
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (key >= cut).cast("int")
    return shard.cast("int")


def assign_shards(documents: DataFrame, shards: int = 16, text_column: str = "text") -> DataFrame:
    """The documents with an int column ``shard``, replacing one of that name."""
    key = text_key(F.col(text_column))
    rows = materialize(documents.select(key.alias("key"), text_size(F.col(text_column)).alias("size")), "shards")
    return documents.withColumn("shard", shard_of(key, shard_cuts(rows, shards)))


def shard_table(documents: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its size, text checksum, shard and slot within the shard.

    The largest shard is as small as contiguous cuts allow; a text group larger
    than a fair share has a shard of its own, and the others are even without it. Slots count from 0 without gaps in each
    shard. Null texts are grouped with empty ones. Repeated rows and null ids get
    slots of their own. With fewer groups than shards some shards stay empty.
    """
    text = F.col(text_column)
    rows = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            text_size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("crc"),
            text_key(text).alias("key"),
        ),
        "shards",
    )
    cells = 64 * min(256, 1 + rows.count() // ROWS_PER_CELL)
    placed = rows.withColumn("shard", shard_of(F.col("key"), shard_cuts(rows, shards))).withColumn(
        "cell", F.pmod(F.xxhash64("id", "key"), F.lit(cells)).cast("int")
    )
    placed = materialize(placed.drop("key"), "shards")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    offsets = offsets.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "cell").orderBy("id", "crc", "size")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(offsets), ["shard", "cell"]).select(
        F.col("id").alias(id_column),
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("place") + F.col("offset")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
