"""Token counts of whole texts under a byte-level BPE tokenizer.

Most pre-tokens of ordinary text are themselves vocabulary entries. For each
entry it is established once, with the tokenizer itself, whether its string
encodes alone to exactly one token; such pre-tokens are then counted without
merging, and only the others are merged, by a faster library with the same merges.
Counts equal those of the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The pre-token pattern of byte-level BPE.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
#: Code points compared one by one; private use and unassigned planes are left to the tokenizer.
CHARACTERS = ((0x0, 0xD800), (0xE000, 0x24000))


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON; it must be plain byte-level BPE without a normalizer."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not plain byte-level BPE")
    return text


def merger(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Encodes a text by the tokenizer's merges, whose order its token numbers must follow."""
    model = json.loads(tokenizer_json)["model"]
    numbers = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if numbers != sorted(numbers):
        raise ValueError("the token numbers do not follow the merges")
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merged = {*numbers, *(model["vocab"][c] for c in byte)}
    ranks = {bytes(byte[c] for c in token): n for token, n in model["vocab"].items() if n in merged}
    return tiktoken.Encoding("merges", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that encode alone to one token."""
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "�" not in s and s not in added]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)


def disputed_characters(tokenizer: Tokenizer, merge: Callable[[str], list[int]]) -> str:
    """Characters at which texts are split otherwise here than by the tokenizer.

    Regular-expression libraries follow different Unicode versions, so recently
    assigned letters may differ. Texts that hold one are left to the tokenizer.
    """
    split, cut = regex.compile(PRE_TOKENS).findall, tokenizer.pre_tokenizer.pre_tokenize_str

    def differing(codes: range) -> list[str]:
        probe = "".join(f"a{chr(c)}1 {chr(c)}. " for c in codes)
        pieces = [probe[a:b] for _, (a, b) in cut(probe)]
        if split(probe) == pieces and merge(probe) == [n for p in pieces for n in merge(p)] == tokenizer.encode(probe).ids:
            return []
        if len(codes) == 1:
            return [chr(codes[0])]
        half = len(codes) // 2
        return differing(codes[:half]) + differing(codes[half:])

    return "".join(c for first, last in CHARACTERS for start in range(first, last, 1024) for c in differing(range(start, start + 1024)))


class _WordCounts(dict):
    """Tokens of each blank-led word, filled on demand and emptied when it grows large."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self[word] = self._count(" " + word)
        return n


@lru_cache(maxsize=1)
def text_counter(tokenizer_json: str, whole: frozenset[str], disputed: str) -> Callable[[str], int]:
    """A function that gives the number of tokens of a text, made once a process."""
    tokenizer, merge = Tokenizer.from_str(tokenizer_json), merger(tokenizer_json)
    split = regex.compile(PRE_TOKENS).findall
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    left_to_tokenizer, last = frozenset(disputed), chr(CHARACTERS[-1][1] - 1)
    blank_before_space = re.compile(r"[\s\x1c-\x1f\x85] ")

    def pieces(text: str) -> int:
        return sum(1 if p in whole else len(merge(p)) for p in split(text))

    of_word = _WordCounts(pieces)

    def unusual(text: str) -> bool:
        # Thousands of characters are looked up in a set: a pattern would try them one by one.
        if any(string in text for string in added):
            return True
        characters = () if text.isascii() else set(text)
        return bool(characters) and (max(characters) > last or not left_to_tokenizer.isdisjoint(characters))

    def count(text: str) -> int:
        if not text:
            return 0
        if unusual(text):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        if blank_before_space.search(text):
            return pieces(text)
        # Every space here starts a pre-token, so words can be counted one by one.
        first, *rest = text.split(" ")
        return pieces(first) + sum(map(of_word.__getitem__, rest))

    return count


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; null counts as empty.

    No special tokens are added; their strings inside texts are read as the
    tokenizer reads them by default. The tokenizer file is read where the query
    is built, so executors need no copy of it.
    """
    source = read_tokenizer(tokenizer_path)
    tokenizer = Tokenizer.from_str(source)
    whole, disputed = whole_tokens(tokenizer), disputed_characters(tokenizer, merger(source))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = text_counter(source, whole, disputed)
        for texts in batches:
            yield pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return tokens(text)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and whether it exceeds ``limit`` tokens.

    One row per input row, repeated rows and null ids included; a null text counts
    as empty. Other columns are not read.
    """
    rows = documents.select(
        F.col(id_column),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_column), tokenizer_path).alias("n_tokens"),
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
