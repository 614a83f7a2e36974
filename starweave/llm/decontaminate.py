"""Finding and cutting benchmark passages in training documents.

The normalised benchmark items form one generalised suffix automaton over words.
A document's words are streamed through it, which gives at every word the longest
benchmark passage that ends there. Where that reaches the window length, or a
whole shorter item ends, the words are hit. Stretches of words that occur in no
item cannot hold a passage and are passed over without the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.words import ALPHANUMERIC, Block, word_blocks

BLOCK_WORDS = 300_000


class PassageAutomaton:
    """Generalised suffix automaton of word sequences, with the items of each passage."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.words = np.unique(np.concatenate([w for _, w in items]))
        self.shortest = min(min(window, len(w)) for _, w in items)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[set[str]] = [set()]
        self.short_ends: list[int] = [0]  # length of the short item whose last word ends this state's text
        codes = [(name, np.searchsorted(self.words, w).tolist()) for name, w in items]
        for _, item in codes:
            last = 0
            for code in item:
                last = self._extend(last, code)
        for name, item in codes:
            self._label(name, item)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.names.append(set())
        self.short_ends.append(0)
        return len(self.next) - 1

    def _split(self, parent: int, code: int) -> int:
        """The state of the parent's text followed by ``code`` and of nothing longer."""
        child = self.next[parent][code]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(code) == child:
            self.next[parent][code] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _label(self, name: str | None, item: list[int]) -> None:
        """Note the item at the states of its windows."""
        state = length = 0
        for code in item:
            state, length = self.step(state, length, code)
            if length >= self.window:
                self.names[self.cut(state, self.window)].add(name)
        if len(item) < self.window:
            state = self.cut(state, len(item))
            self.names[state].add(name)
            self.short_ends[state] = len(item)

    def step(self, state: int, length: int, code: int) -> tuple[int, int]:
        """The longest known passage after one more word."""
        while code not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.next[state][code], length + 1

    def cut(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a state's text."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, codes: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First and last word, end exclusive, and items of each passage found."""
        state = length = 0
        for end, code in enumerate(codes, 1):
            state, length = self.step(state, length, code)
            if length >= self.window:
                yield end - self.window, end, self.names[self.cut(state, self.window)]
            if self.shortest < self.window:
                at = state
                while at > 0:
                    size = self.short_ends[at]
                    if size and size <= length:
                        yield end - size, end, self.names[at]
                    at = self.link[at]


def _known_runs(block: Block, automaton: PassageAutomaton) -> Iterator[tuple[int, int, np.ndarray]]:
    """Stretches of benchmark words within a row that are long enough for a passage."""
    place = np.searchsorted(automaton.words, block.hashes)
    place[place == len(automaton.words)] = 0
    known = np.zeros(len(place) + 2, bool)
    known[1:-1] = automaton.words[place] == block.hashes
    changes = np.unique(np.concatenate([np.flatnonzero(known[1:] != known[:-1]), block.bounds]))
    long_enough = np.flatnonzero(np.diff(changes) >= automaton.shortest)
    for start, end in zip(changes[long_enough], changes[long_enough + 1], strict=True):
        if known[start + 1]:
            yield int(start), int(end), place[start:end]


def benchmark_items(benchmark: DataFrame, id_column: str, text_column: str) -> list[list[tuple[str | None, np.ndarray]]]:
    """Word hashes of the items that have words, in blocks of bounded size."""
    blocks: list[list[tuple[str | None, np.ndarray]]] = [[]]
    held = 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column).cast("string")).toLocalIterator():
        words = np.concatenate([b.hashes for b in word_blocks(pa.array([text], pa.string()), ALPHANUMERIC)])
        if len(words):
            if held and held + len(words) > BLOCK_WORDS:
                blocks.append([])
                held = 0
            blocks[-1].append((name, words))
            held += len(words)
    return [b for b in blocks if b]


FOUND = "struct<n_words: long, n_hit: long, items: array<string>, clean_text: string>"


def find_passages(text: Column, benchmark: DataFrame, window: int, id_column: str = "item_id", text_column: str = "text") -> Column:
    """Benchmark passages of a text column: words, words hit, ids of the items found
    in text order, and the text without the words hit (null if there are none).

    The benchmark is read where the query is built and sent to every task; it is a
    fixed set of test items, searched in blocks of bounded size.
    """
    blocks = benchmark_items(benchmark, id_column, text_column)

    @F.arrow_udf(FOUND)
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [PassageAutomaton(items, window) for items in blocks]
        for texts in batches:
            n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            items: list[list[str]] = [[]] * len(texts)
            clean: list[str | None] = [None] * len(texts)
            for block in word_blocks(texts, ALPHANUMERIC):
                n_words[block.first_row : block.first_row + block.rows] = np.diff(block.bounds)
                hit = np.zeros(len(block.hashes), bool)
                names: dict[int, set[str]] = {}
                for automaton in automata:
                    for start, _, codes in _known_runs(block, automaton):
                        for first, last, found in automaton.hits(codes.tolist()):
                            hit[start + first : start + last] = True
                            row = int(np.searchsorted(block.bounds, start, "right")) - 1
                            names.setdefault(row, set()).update(found)
                for row, found in names.items():
                    low, high = block.bounds[row : row + 2]
                    n_hit[block.first_row + row] = hit[low:high].sum()
                    items[block.first_row + row] = sorted(found - {None})
                    clean[block.first_row + row] = _without(block, row, np.flatnonzero(hit[low:high]) + low)
            yield pa.StructArray.from_arrays(
                [pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(clean, pa.string())],
                ["n_words", "n_hit", "items", "clean_text"],
            )

    return passages(text)


def _without(block: Block, row: int, words: np.ndarray) -> str:
    """A row's text without the given words and what stands between them."""
    low, high = block.offsets[row : row + 2]
    keep = np.ones(high - low, bool)
    for run in np.split(words, np.flatnonzero(np.diff(words) > 1) + 1):
        keep[block.starts[run[0]] - low : block.ends[run[-1]] - low] = False
    return block.data[low:high][keep].tobytes().decode("utf-8")


def is_contaminated(n_hit: Column, n_words: Column, coverage: float = 0.05) -> Column:
    """Whether passages cover at least the given share of a document's words."""
    return (n_hit > 0) & (n_hit >= n_words * F.lit(coverage).cast("decimal(9,6)"))


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, coverage: float = 0.05, text_column: str = "text"
) -> DataFrame:
    """Documents free of benchmark passages, all columns kept.

    A document mostly made of passages (``coverage`` of its words or more) goes;
    from the others the passages are cut. Null and empty texts stay as they are.
    """
    found = f"{text_column}_passages"
    while found in documents.columns:
        found += "_"
    marked = documents.withColumn(found, find_passages(F.col(text_column), benchmark, window))
    clean = marked.where(~is_contaminated(F.col(found)["n_hit"], F.col(found)["n_words"], coverage))
    return clean.withColumn(text_column, F.coalesce(F.col(found)["clean_text"], F.col(text_column))).drop(found)


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document its words, the words hit, the items found and the verdict.

    Repeated items count once. An item without an id marks words but is not listed.
    Null texts have no words; repeated rows are judged one by one.
    """
    rows = documents.select(F.col(id_column), find_passages(F.col(text_column), benchmark, window).alias("found"))
    return rows.select(
        id_column,
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated(F.col("found.n_hit"), F.col("found.n_words")).alias("contaminated"),
    )
