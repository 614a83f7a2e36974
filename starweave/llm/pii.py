"""Personal data in texts: exact patterns, and a semi-Markov model for what they miss.

E-mail and IP addresses, card numbers and phone numbers in their regular form are
found by pattern. In the words around digits and at-signs a semi-Markov conditional random field
then scores whole spans of a few words, by what the span looks like as one piece,
and the best division of the stretch into spans is found by dynamic programming.
The field is trained on the corpus itself: pattern matches are the examples, shown
also in the broken forms that patterns do not match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.words import text_bytes
from starweave.plans.storage import materialize

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 7
#: of each kind
TRAINING_STRETCHES = 600

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_CUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NEXT_WORD = re.compile(r"[\x20\x09-\x0D]([^\x20\x09-\x0D]+)")
_BLANK = frozenset("\x20\t\n\v\f\r")
#: at most 28 words of a stretch, words of over 200 characters in parts
_PIECE = re.compile(r"(?:[^\x20\x09-\x0D]{1,200}[\x20\x09-\x0D]?){1,28}")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        at += 1
        if domain:
            done = at = domain.end()
            yield "email", start, done


def pattern_spans(text: str) -> list[Span]:
    """Regular personal data, by kind and then by start; positions count characters."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m.group()))
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
            found.append(("phone", *m.span()))
    return found


def _word_start(text: str, at: int, least: int = 0) -> int:
    """Start of the word that ends at ``at`` or holds it."""
    while at > least and text[at - 1] not in _BLANK:
        at -= 1
    return at


def _gaps(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """What lies between the words that the spans taken touch."""
    at = 0
    for start, end in sorted((start, end) for _, start, end in taken):
        if (stop := _word_start(text, start)) > at:
            yield at, stop
        rest = _WORD.match(text, end)
        at = max(at, rest.end() if rest else end)
    yield at, len(text)


def stretches(text: str, taken: list[Span]) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring words around digits and at-signs, as far as a span can reach, outside the spans taken."""
    for low, high in _gaps(text, taken):
        words: list[tuple[int, int]] = []
        done = low
        for cue in _CUE.finditer(text, low, high):
            if cue.start() < done:
                continue
            if not words or cue.start() >= words[-1][1]:
                least = words[-1][1] if words else low
                start = _word_start(text, cue.start(), least)
                near = [(start, _WORD.match(text, start, high).end())]
                while len(near) < MAX_WORDS and start - 1 > least and text[start - 2] not in _BLANK:
                    near.append((_word_start(text, start - 1, least), start - 1))
                    start = near[-1][0]
                if words and start > words[-1][1] + 1:
                    yield words
                    words = []
                words += near[::-1]
            done = next(end for _, end in words[-MAX_WORDS:] if end > cue.start())
            after = sum(start >= done for start, _ in words[-MAX_WORDS:])
            while after < MAX_WORDS - 1 and (word := _NEXT_WORD.match(text, words[-1][1], high)):
                words.append(word.span(1))
                after += 1
        if words:
            yield words


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it; a bracket stays with its partner."""
    while end > start and text[end - 1] in ".,;:!?\"'" or (text[end - 1 : end] == ")" and "(" not in text[start:end]):
        end -= 1
    while start < end and text[start] in ".,;:\"'" or (text[start : start + 1] == "(" and ")" not in text[start:end]):
        start += 1
    return start, end


def span_features(span: str) -> np.ndarray:
    """What a span looks like as a whole."""
    groups = [len(g) for g in _DIGITS.findall(span)]
    digits, letters = sum(groups), sum(c.isalpha() for c in span)
    user, at, host = span.partition("@")
    return np.array(
        [
            1.0,
            digits == 0,
            1 <= digits <= 8,
            9 <= digits <= 12,
            13 <= digits <= 19,
            digits > 19,
            letters > 0,
            bool(at),
            bool(user and at and "." in host.strip(".")),
            len(groups) == 4 and max(groups) <= 3 and span.count(".") == 3,
            groups in ([16], [4, 4, 4, 4]),
            groups[-3:] == [3, 3, 4],
            span[:1] in ("+", "("),
            " " in span,
            any(c in "=\"/_#" for c in span),
            bool(at) and max(len(user.split()), len(host.split())) > 1,
            not (span[:1].isalnum() or span[:1] in ("+", "(")) or not (span[-1:].isalnum() or span[-1:] == ")"),
        ],
        float,
    )


FEATURES = 17


#: first word, last word (exclusive) and features of a span
Candidate = tuple[int, int, np.ndarray]


def spans_of(text: str, words: list[tuple[int, int]]) -> Iterator[Candidate]:
    """Every span of at most ``MAX_WORDS`` words that can be personal data, by last word.

    It has a digit or an at-sign. Only around an at-sign do words of letters belong to it.
    """
    has = [(bool(_CUE.search(w)), "@" in w, any(map(str.isalpha, w))) for w in (text[a:b] for a, b in words)]
    for last in range(len(words)):
        cue = sign = plain = False
        for first in range(last, max(-1, last - MAX_WORDS), -1):
            cue, sign, plain = cue or has[first][0], sign or has[first][1], plain or (has[first][2] and not has[first][0])
            if cue and (sign or not plain):
                start, end = trimmed(text, words[first][0], words[last][1])
                if start < words[first][1] and end > words[last][0]:  # else a shorter span is the same
                    yield first, last + 1, span_features(text[start:end])


@dataclass
class SpanField:
    """A semi-Markov conditional random field: one weight vector per kind of span.

    A word outside every span scores 0; a span scores the product of its kind's
    weights and its features.
    """

    weights: np.ndarray

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The spans of the division with the highest score."""
        candidates = list(spans_of(text, words))
        scores = np.array([f for _, _, f in candidates]).reshape(-1, FEATURES) @ self.weights.T
        kinds, highest = scores.argmax(1).tolist(), scores.max(1).tolist()
        total, back, at = [0.0], [(0, -1)], 0
        for end in range(1, len(words) + 1):
            total.append(total[-1])
            back.append((end - 1, -1))
            while at < len(candidates) and candidates[at][1] == end:
                first = candidates[at][0]
                if total[first] + highest[at] > total[end]:
                    total[end], back[end] = total[first] + highest[at], (first, kinds[at])
                at += 1
        found, end = [], len(words)
        while end:
            first, kind = back[end]
            if kind >= 0:
                found.append((KINDS[kind], *trimmed(text, words[first][0], words[end - 1][1])))
            end = first
        return found[::-1]


#: number of words, candidate spans, and kind, first and last word (exclusive) of the true one
Case = tuple[int, list[Candidate], tuple[int, int, int] | None]


class Cases:
    """Training stretches side by side, each with one true span or none."""

    def __init__(self, cases: list[Case]):
        flat = [(i, first, end, features) for i, (_, spans, _) in enumerate(cases) for first, end, features in spans]
        self.case, self.first, self.end = np.array([f[:3] for f in flat], int).reshape(-1, 3).T
        self.features = np.array([f[3] for f in flat]).reshape(-1, FEATURES)
        self.words = np.array([n for n, _, _ in cases])
        self.true = np.zeros((len(flat), len(KINDS)))
        for at, (i, first, end, _) in enumerate(flat):
            if (truth := cases[i][2]) and truth[1:] == (first, end):
                self.true[at, truth[0]] = 1

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Of the mean log-likelihood of the true divisions."""
        n, most = len(self.words), int(self.words.max())
        scores = self.features @ weights.T
        span = np.full((n, most + 1, MAX_WORDS + 1), -np.inf)
        span[self.case, self.first, self.end - self.first] = np.logaddexp.reduce(scores, axis=1)
        before, after = np.full((n, most + 1), -np.inf), np.full((n, most + 1), -np.inf)
        before[:, 0] = 0.0
        for end in range(1, most + 1):
            ways = [before[:, end - k] + span[:, end - k, k] for k in range(1, min(MAX_WORDS, end) + 1)]
            before[:, end] = np.logaddexp.reduce([before[:, end - 1], *ways])
        after[np.arange(n), self.words] = 0.0
        for first in range(most - 1, -1, -1):
            ways = [after[:, first + k] + span[:, first, k] for k in range(1, min(MAX_WORDS, most - first) + 1)]
            after[:, first] = np.where(self.words == first, 0.0, np.logaddexp.reduce([after[:, first + 1], *ways]))
        around = before[self.case, self.first] + after[self.case, self.end] - after[self.case, 0]
        return (self.true - np.exp(np.minimum(scores + around[:, None], 0))).T @ self.features / n


def broken_forms(kind: str, value: str) -> list[str]:
    """The value, and ways to write it that its pattern does not match."""
    if kind == "phone":
        return [value, value.lstrip("+"), re.sub(r"^\+[0-9]+[\x20-]?", "", value)]
    if kind == "card":
        digits = "".join(_DIGITS.findall(value))
        return [value, digits[:-1] + str((int(digits[-1]) + 1) % 10), ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    if kind == "email":
        return [value, value.replace("@", "@ "), value.replace("@", " @ ")]
    return [value, value.replace(".", " . ")]


def fit_field(examples: list[tuple[str, str]], others: list[str], rounds: int = 30) -> SpanField:
    """Train on (kind, value) examples and on stretches that hold no personal data.

    Examples are shown between words of those stretches, so that spans learn to end.
    """
    cases: list[Case] = []
    plain = [w for other in others for w in other.split() if w.isalpha()] or ["word"]
    for kind, value in examples:
        for form in broken_forms(kind, value):
            n = len(_WORD.findall(form))
            if 0 < n <= MAX_WORDS:
                left, right = [" ".join(plain[(len(cases) * 4 + k) % len(plain)] for k in (i, i + 1)) for i in (0, 2)]
                shown = f"{left} {form} {right}"
                words = [m.span() for m in _WORD.finditer(shown)]
                cases.append((len(words), list(spans_of(shown, words)), (KINDS.index(kind), 2, 2 + n)))
    for other in others:
        words = [m.span() for m in _WORD.finditer(other)]
        cases.append((len(words), list(spans_of(other, words)), None))
    field = SpanField(np.zeros((len(KINDS), FEATURES)))
    field.weights[:, 0] = -2.0
    squares = np.full_like(field.weights, 1e-6)
    together = Cases(cases) if cases else None
    for _ in range(rounds if cases else 0):
        slope = together.gradient(field.weights) - 1e-3 * field.weights
        squares += slope**2
        field.weights += slope / np.sqrt(squares)
    return field


@F.arrow_udf(T.ArrayType(T.StringType()))
def _examples(texts: pa.Array) -> pa.Array:
    """All pattern matches as ``kind:value``, and pieces of all other stretches as ``:words``."""
    out = []
    for text in texts.to_pylist():
        spans = pattern_spans(text or "")
        rest = (p.strip() for w in stretches(text or "", spans) for p in _PIECE.findall(text, w[0][0], w[-1][1]))
        out.append(sorted({f"{k}:{text[a:b]}" for k, a, b in spans} | {f":{p}" for p in rest if _CUE.search(p)}))
    return pa.array(out, pa.list_(pa.string()))


def training_sample(documents: DataFrame, text_column: str = "text", most: int = TRAINING_STRETCHES) -> list[tuple[str, str]]:
    """Of each kind, and of other stretches (kind ``""``), at most ``most`` distinct ones, chosen by hash.

    All matches and stretches of all texts take part in the choice; long stretches do so piece by piece.
    """
    held = documents.where(F.col(text_column).rlike("[0-9@]")).select(F.explode(_examples(text_column)).alias("example"))
    held = materialize(held.distinct(), "personal")
    found = []
    for kind in (*KINDS, ""):
        sample = held.where(F.col("example").startswith(f"{kind}:")).orderBy(F.xxhash64("example"), "example").limit(most)
        found += [(kind, r.example[len(kind) + 1 :]) for r in sample.collect()]
    return found


def train_field(documents: DataFrame, text_column: str = "text") -> SpanField:
    """Fit on a bounded sample of the corpus that has examples of every kind present."""
    rows = training_sample(documents, text_column)
    return fit_field([(k, v) for k, v in rows if k], [v for k, v in rows if not k])


_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_FOUND = T.StructType([T.StructField("regular", _SPANS), T.StructField("added", _SPANS)])


def _span_array(rows: list[list[Span]]) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in r] for r in rows], pa.list_(kind))


def find_personal_data(text: Column, field: SpanField) -> Column:
    """Spans matched by pattern (``regular``) and those that the field adds (``added``)."""

    @F.arrow_udf(_FOUND)
    def spans(texts: pa.Array) -> pa.Array:
        regular: list[list[Span]] = [[]] * len(texts)
        added: list[list[Span]] = [[]] * len(texts)
        data, offsets = text_bytes(texts)
        data = data[offsets[0] : offsets[-1]]
        cues = np.flatnonzero((data == 0x40) | ((data >= 0x30) & (data <= 0x39))) + offsets[0]
        for row in np.unique(np.searchsorted(offsets, cues, "right") - 1).tolist():
            value = texts[row].as_py()
            regular[row] = pattern_spans(value)
            added[row] = [s for words in stretches(value, regular[row]) for s in field.best(value, words)]
        return pa.StructArray.from_arrays([_span_array(regular), _span_array(added)], ["regular", "added"])

    return spans(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind and then by start, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"], s["end"], s["kind"]))
    return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of regular spans of each kind, their digest, and all spans.

    Spans that the field adds never overlap regular ones. Null texts count as
    empty; repeated rows and null ids are treated like any other row.
    """
    field = train_field(documents, text_column)
    rows = documents.select(F.col(id_column), find_personal_data(F.col(text_column), field).alias("found"))
    return rows.select(
        id_column,
        *[_number(F.col("found.regular"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(F.col("found.regular")), 256).alias("base_sha256"),
        _listed(F.concat("found.regular", "found.added")).alias("spans"),
    )
