"""Reductions of re-sent feed rows.

Feeds re-send rows, so most operators first reduce a feed to one row per business
key: its latest (or earliest) filed row. This is written as a grouped ``max``/``min``
of a struct led by ``file_date``, which Spark aggregates partially on the map side:
a key re-sent a million times, or one holding a third of all rows, collapses
before the shuffle instead of being sorted in one task as a window would need.
Ties on ``file_date`` are exact copies in these feeds; the remaining struct
fields still break them deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest]).alias("_row")
    out = df.groupBy(*keys).agg(fn(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    return _pick(df, keys, order_col, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    return _pick(df, keys, order_col, F.min)
