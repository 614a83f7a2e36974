"""Linking documents whose sets of word shingles are similar.

Shingles have one order for all documents, rare ones before frequent ones. Two sets
with the Jaccard similarity asked for share a shingle among the first few of each,
their prefixes. Documents of equal size and prefix form one group; groups that share
enough of their prefixes are expanded into members, and these are compared in full.

Very frequent shingles reach a prefix only in texts that consist of them, such as the
near copies of one text. Those are first compared with a few typical documents that
share the shingle, and afterwards only texts not yet connected are paired.

Each set also has a sketch: for 256 ranges of hashes, whether it holds an odd number of
shingles there. Two sets differ in at least as many shingles as their sketches have
unequal bits, which rules out most pairs among distant copies of one text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import broadcast_if_small, most_frequent
from starweave.llm.components import connected_components
from starweave.llm.words import FOLDED, rolling, word_blocks
from starweave.plans.storage import materialize

WORDS_AT_ONCE = 2_000_000
FREQUENT_SHINGLES = 1 << 18
FREQUENT_IN_LOT = 3
TYPICAL_TEXTS = 4
SHARED_AT_LEAST = 3
SKETCH_BITS = 256


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``share`` / ``whole`` on shingles of ``words`` words."""

    words: int = 5
    share: int = 80
    whole: int = 100

    def prefix(self, n):
        """Shingles of a set of size ``n`` of which a similar set has at least one; for numbers and columns."""
        most = (self.share * n + self.whole - 1) // self.whole if isinstance(n, int) else F.ceil(self.share * n / self.whole)
        return n - most + 1

    def overlap(self, a: Column, b: Column) -> Column:
        """Shingles that similar sets of these sizes have in common."""
        return F.ceil(self.share * (a + b) / (self.share + self.whole))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles in equal ranges of hashes, as 64-bit integers."""
    ranges = (shingles >> np.uint64(65 - SKETCH_BITS.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(ranges, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in rising order of hash; a shorter text is one shingle."""
    for block in word_blocks(texts, FOLDED):
        shingles = rolling(block.hashes, words)
        for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            if end - start >= words:
                found = np.sort(shingles[start : end - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > start:
                digest = hashlib.blake2b(block.hashes[start:end].tobytes(), digest_size=8).digest()
                yield np.frombuffer(digest, np.uint64)
            else:
                yield block.hashes[:0]


def _frequent(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that repeat within a lot of texts, with their number there."""

    def count(lot: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(lot), return_counts=True)
        often = n >= FREQUENT_IN_LOT
        return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for block in word_blocks(batch.column(0), FOLDED):
                lot.append(rolling(block.hashes, words))
                held += len(lot[-1])
                if held >= WORDS_AT_ONCE:
                    yield count(lot)
                    lot, held = [], 0
        if lot:
            yield count(lot)

    return run


_SETS = pa.schema(
    [("id", pa.int64()), ("n", pa.int64()), ("set_id", pa.binary()), ("prefix_id", pa.binary()), ("frequent", pa.int32()), ("prefix", pa.list_(pa.int64()))]
    + [("sketch", pa.list_(pa.int64()))]
)


def _prefixes(how: Similarity, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, digest and prefix of each document's set; ``frequent`` shingles come last in the order."""

    def last_ones(shingles: np.ndarray, late: np.ndarray) -> np.ndarray:
        at = np.searchsorted(late, shingles)
        at[at == len(late)] = 0
        return late[at] == shingles if len(late) else np.zeros(len(shingles), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = frequent.value
        for batch in batches:
            sizes, digests, groups, n_late, prefixes, sketches = [], [], [], [], [], []
            for found in shingle_sets(batch.column(1), how.words):
                n = len(found)
                need = how.prefix(n) if n else 0
                head = found[: 2 * need]
                is_late = last_ones(head, late)
                if len(head) - is_late.sum() < need:
                    head, is_late = found, last_ones(found, late)
                prefix = np.concatenate([head[~is_late], head[is_late]])[:need]
                sizes.append(n)
                n_late.append(max(0, need - int((~is_late).sum())))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                groups.append(hashlib.blake2b(prefix.tobytes(), digest_size=16, key=n.to_bytes(8, "little")).digest())
                prefixes.append(prefix.view(np.int64))
                sketches.append(sketch(found))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            columns = [batch.column(0), *[pa.array(c, _SETS.field(i).type) for i, c in enumerate((sizes, digests, groups, n_late), 1)], lists]
            columns.append(pa.array(sketches, _SETS.field("sketch").type))
            yield pa.RecordBatch.from_arrays(columns, schema=_SETS)

    return run


def _similar(how: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a"), how.words), shingle_sets(batch.column("text_b"), how.words)):
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(how.whole * common >= how.share * (len(both) - common) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose texts are similar; ``texts`` has id and text."""
    ids = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "similar")
    needed = materialize(texts.join(broadcast_if_small(ids), "id").select("id", "text"), "similar")
    side = [needed.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    return materialize(pairs.join(side[0], "a").join(side[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar(how), "a long, b long"), "similar")


def _first_pairs(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Members with the head of their group, and heads with the typical heads that share a frequent shingle.

    Among near copies of one text the typical ones have the fewest shingles of their
    own. Two copies may each be like a third but not like each other, so several are tried.
    """
    own = F.size("prefix") - F.col("frequent")
    late = F.slice("prefix", own + 1, F.col("frequent"))
    shared = groups.where("frequent > 0").select("head", own.alias("own"), F.explode(late).alias("shingle"))
    typical = shared.groupBy("shingle", F.pmod(F.xxhash64("head"), F.lit(TYPICAL_TEXTS))).agg(F.min(F.struct("own", "head")).alias("first"))
    typical = typical.select("shingle", F.col("first.head").alias("b"))
    stars = shared.join(typical, "shingle").where("head <> b").select(F.col("head").alias("a"), "b")
    return stars.union(members.select("id", "head")).distinct()


def _group_pairs(groups: DataFrame, how: Similarity) -> DataFrame:
    """Heads of groups in different parts that share enough of their prefixes.

    Of two similar sets that have at least ``overlap`` shingles in common, the k-th
    common one has at most size - overlap foreign ones before it in either order.
    Groups without a sketch have members of several sets, which it could not speak for.
    """
    rows = groups.select("head", "part", "n", "sketch", F.posexplode("prefix").alias("place", "shingle"))
    parts = rows.groupBy("shingle").agg(F.min("part").alias("main"), F.max("part").alias("other")).where("main < other")
    shared = materialize(rows.join(parts.drop("other"), "shingle"), "similar")
    x, y = shared.where("part <> main").alias("x"), shared.alias("y")
    once = (F.col("y.part") == F.col("y.main")) | (F.col("x.head") < F.col("y.head"))
    sizes = how.share * F.greatest("x.n", "y.n") <= how.whole * F.least("x.n", "y.n")
    foreign = {s: F.col(f"{s}.n") - how.overlap(F.col("x.n"), F.col("y.n")) for s in "xy"}
    need = F.least(F.lit(SHARED_AT_LEAST), *[how.prefix(F.col(f"{s}.n")) - foreign[s] for s in "xy"])
    early = (F.col("x.place") < foreign["x"] + need) & (F.col("y.place") < foreign["y"] + need)
    unequal = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    near = F.coalesce(unequal <= F.col("x.n") + F.col("y.n") - 2 * how.overlap(F.col("x.n"), F.col("y.n")), F.lit(True))
    met = x.join(y, F.col("x.shingle") == F.col("y.shingle")).where((F.col("x.part") != F.col("y.part")) & once & sizes & early & near)
    met = met.select(F.greatest("x.head", "y.head").alias("a"), F.least("x.head", "y.head").alias("b"), need.alias("need"))
    return met.groupBy("a", "b", "need").agg(F.count("*").alias("common")).where("common >= need").select("a", "b")


def similar_documents(documents: DataFrame, how: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the least id that links lead to.

    Texts without words link with nothing. Rows that share an id count as one
    document with several texts. A row without an id takes no part: its component
    is null. Repeated rows give repeated results.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    often = texts.select("text").mapInArrow(_frequent(how.words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = most_frequent(materialize(often, "similar"), FREQUENT_SHINGLES).toArrow()["shingle"].to_numpy()
    frequent = documents.sparkSession.sparkContext.broadcast(np.sort(often.view(np.uint64)))
    schema = "id long, n long, set_id binary, prefix_id binary, frequent int, prefix array<long>, sketch array<long>"
    sets = materialize(texts.mapInArrow(_prefixes(how, frequent), schema), "similar")
    linkable = sets.where("n > 0 and id is not null")

    first = F.min(F.struct("id", "n", "frequent", "prefix")).alias("first")
    one_set = F.when(F.min("set_id") == F.max("set_id"), F.min("sketch")).alias("sketch")
    groups = linkable.groupBy("prefix_id").agg(first, one_set)
    groups = materialize(groups.select("prefix_id", F.col("first.id").alias("head"), "first.n", "first.frequent", "first.prefix", "sketch"), "similar")
    classes = materialize(linkable.groupBy("set_id", "prefix_id").agg(F.min("id").alias("id"), F.min("sketch").alias("sketch")), "similar")
    members = materialize(classes.join(groups.select("prefix_id", "head"), "prefix_id").where("id <> head").select("id", "head", "prefix_id", "sketch"), "similar")
    links = similar_pairs(materialize(_first_pairs(groups, members), "similar"), texts, how)

    # Members unlike the head of their group stand for themselves from here on.
    alike = members.join(links, (F.col("id") == F.col("a")) & (F.col("head") == F.col("b")), "left")
    alone = alike.where("a is null").select(F.col("id").alias("own"), "prefix_id", "sketch")
    more = groups.drop("sketch").join(broadcast_if_small(materialize(alone, "similar")), "prefix_id").withColumn("head", F.col("own")).select(groups.columns)
    parts = connected_components(links)
    heads = groups.union(more).join(parts, F.col("head") == F.col("node"), "left").withColumn("part", F.coalesce("component", "head"))
    pairs = materialize(_group_pairs(heads.select("head", "part", "n", "prefix", "sketch"), how), "similar")

    expand = alike.where("a is not null").select("head", F.col("id").alias("member"))
    for end in ("a", "b"):
        others = pairs.join(expand.withColumnRenamed("head", end), end).drop(end).withColumnRenamed("member", end)
        pairs = pairs.unionByName(others)
    links = links.union(similar_pairs(materialize(pairs, "similar"), texts, how))

    found = sets.select("id", "n", "set_id").join(classes.select("set_id", F.col("id").alias("node")), "set_id", "left")
    found = found.join(connected_components(links), "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_similar(documents: DataFrame, how: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are the least of their component, all columns kept.

    Documents without an id stay.
    """
    found = similar_documents(documents, how, id_column, text_column)
    gone = found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("gone")).distinct()
    gone = broadcast_if_small(materialize(gone, "similar"))
    return documents.join(gone, documents[id_column] == gone["gone"], "left_anti")
