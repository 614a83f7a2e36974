"""A text quality score learnt from pairwise preferences.

A document labelled good is preferred to one labelled bad. Under the Bradley-Terry
model the chance of that preference is the logistic function of the difference of
the two scores, so a linear score is fitted by logistic loss on differences of
features. Documents are then accepted above a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.llm.common import checksum_part
from starweave.llm.words import FOLDED, Block, word_blocks

TRAINING_ROWS = 20_000
PAIRS_PER_ROW = 20
RIDGE = 1e-3


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


_UPPER, _DIGIT, _LINE = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789"), _bytes_of("\n")
_SYMBOL, _STOP = _bytes_of("!#$%&()*+/:;<=>?@[\\]^_`{|}~"), _bytes_of(".!?")

FEATURES = (
    "log_words",
    "bytes_per_word",
    "long_words",
    "upper_case",
    "digits",
    "symbols",
    "sentence_ends",
    "same_as_previous",
    "repeated_words",
    "lines_per_word",
)


def _count(where: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """True values between each two bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(where), bounds))


def _repeats(block: Block, row: np.ndarray) -> np.ndarray:
    """Words of each row that occurred in it before."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(44)) | (block.hashes >> np.uint64(20)))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)
    return np.bincount(again.astype(np.int64), minlength=block.rows)


def block_features(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros."""
    n, size = np.diff(block.bounds), np.diff(block.offsets)
    row, data = block.row_of_word(), block.data
    words, length = np.maximum(n, 1), np.maximum(size, 1)
    previous = np.zeros(len(row), bool)
    previous[1:] = (block.hashes[1:] == block.hashes[:-1]) & (row[1:] == row[:-1])
    widths = block.ends - block.starts
    in_words = np.concatenate([[0], np.cumsum(widths)])
    columns = (
        np.log1p(n),
        np.diff(in_words[block.bounds]) / words,
        _count(widths > 12, block.bounds) / words,
        _count(_UPPER[data], block.offsets) / length,
        _count(_DIGIT[data], block.offsets) / length,
        _count(_SYMBOL[data], block.offsets) / length,
        _count(_STOP[data], block.offsets) / words,
        _count(previous, block.bounds) / words,
        _repeats(block, row) / words,
        _count(_LINE[data], block.offsets) / words,
    )
    return np.where((n > 0)[:, None], np.stack(columns, axis=1), 0.0)


@dataclass(frozen=True)
class PreferenceModel:
    """A linear score of standardised features, zero at the acceptance threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return _expand((features - self.centre) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.threshold, -30, 30)))


def _expand(z: np.ndarray) -> np.ndarray:
    """Features within four deviations, and their squares."""
    z = np.clip(z, -4, 4)
    return np.concatenate([z, z * z], axis=1)


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 7) -> PreferenceModel:
    """Fit scores so that good rows beat bad ones.

    The threshold is the quantile of the training scores that best divides good
    from bad. With labels of one kind only, every text scores as that kind.
    """
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    width = 2 * features.shape[1]
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return PreferenceModel(centre, scale, np.zeros(width), -1.0 if len(best) else 1.0)
    rng = np.random.default_rng(seed)
    pairs = PAIRS_PER_ROW * len(features)
    z = _expand((features - centre) / scale)
    difference = z[rng.choice(best, pairs)] - z[rng.choice(worst, pairs)]
    weights = np.zeros(width)
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ lost / pairs - RIDGE * weights
        curvature = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + RIDGE * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    scores = z @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    low, high = np.sort(scores[worst]), np.sort(scores[best])
    errors = len(low) - np.searchsorted(low, cuts) + np.searchsorted(high, cuts)
    fewest = np.flatnonzero(errors == errors.min())
    return PreferenceModel(centre, scale, weights, float((cuts[fewest[0]] + cuts[fewest[-1]]) / 2))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    rows = [block_features(b) for b in word_blocks(texts, FOLDED)]
    table = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
    offsets = np.arange(0, table.size + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = TRAINING_ROWS,
) -> PreferenceModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by the hash of their id.

    Rows without id or label are left out.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "good", text_features("text").alias("features")).toPandas()
    if sample.empty:
        return PreferenceModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(2 * len(FEATURES)), 0.0)
    sample = sample.assign(first=sample["features"].map(lambda f: f[1])).sort_values(["id", "good", "first"])
    return fit_preferences(np.stack(sample["features"].to_list()), sample["good"].to_numpy(bool))


def quality_score(text: Column, model: PreferenceModel) -> Column:
    """Score of a text column under a fitted model; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [model.score(block_features(b)) for b in word_blocks(texts, FOLDED)]
        return pa.array(np.concatenate(rows) if rows else np.zeros(0))

    return score(text)


def score_quality(
    documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document a score learnt from the labels outside the held-out fold.

    Every row gets a score from its text alone, repeated rows, null ids and empty
    texts included; a null id counts to fold 0.
    """
    model = train(documents, labels.where(checksum_part(id_column, folds) != held_out_fold), "quality", id_column, text_column)
    return documents.select(
        id_column,
        (checksum_part(id_column, folds) == held_out_fold).alias("held_out"),
        quality_score(F.col(text_column), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(
    documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that score 0.5 or more, all columns kept."""
    model = train(documents, labels, label_column, id_column, text_column)
    return documents.where(quality_score(F.col(text_column), model) >= 0.5)
