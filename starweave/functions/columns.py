"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.specs import CALENDAR_END, CALENDAR_START


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values concatenated with no separator, NULL as ''.

    Decimals print at their column scale (150.00), so equal numbers hash equally.
    The missing separator is deliberate: 'ab'+'c' hashes like 'a'+'bc'.
    """
    return F.md5(F.concat_ws("", *[col(c).cast("string") for c in cols]))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP, i.e. away from zero)."""
    return F.round(col(c), places)


def date_key(d: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a date: days since the day before ``start``; NULL outside the calendar."""
    d = col(d)
    return F.when(
        d.between(F.lit(start), F.lit(end)),
        F.datediff(d, F.lit(start - dt.timedelta(days=1))),
    ).cast("int")


def lateness_days(delivered_ts: str | Column, estimated_ts: str | Column) -> Column:
    """Delivered date minus estimated date in whole days (lateness, not transit time)."""
    return F.datediff(F.to_date(col(delivered_ts)), F.to_date(col(estimated_ts))).cast("int")


# Lateness buckets of the delivery report: upper bound (inclusive) and label.
LATENESS_BUCKETS = ((0, "Early"), (3, "On Time"), (7, "Slightly Late"))
LATE_LABEL = "Late (7+ days)"


def lateness_bucket(days: str | Column) -> Column:
    days = col(days)
    expr = None
    for upper, label in LATENESS_BUCKETS:
        expr = (F.when if expr is None else expr.when)(days <= upper, F.lit(label))
    return F.when(days.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(LATE_LABEL)))


def present(df_columns: list[str], wanted: list[str]) -> list[str]:
    """The wanted columns that exist, in the wanted order (for selecting what a source has)."""
    have = set(df_columns)
    return [c for c in wanted if c in have]


def batch_label(d: dt.date) -> str:
    """Batch id of an extract day: 'batch_' followed by yyyyMMdd."""
    return "batch_" + d.strftime("%Y%m%d")


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)
