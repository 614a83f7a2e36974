"""Conforming rows to a warehouse table's declared columns.

Columns the writer omitted take their declared default (or NULL); a column the
writer gave explicitly keeps its value, NULL included. A value that does not fit
its declared type (a cast that fails or rounds, a number too large for its precision,
text longer than the column allows) is not silently changed: its row is
rejected instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.specs import WAREHOUSE_SPECS


def _default(value, dtype: T.DataType, load_date: dt.date, load_time: dt.datetime) -> Column:
    if value == "load_date":
        value = load_date
    elif value == "load_time":
        value = load_time
    return F.lit(value).cast(dtype)


def conform(
    df: DataFrame, table: str, load_time: dt.datetime, load_date: dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (conformed rows, rejected rows) for ``table``.

    Rejected rows keep the input's columns plus ``reject_reason``.
    """
    load_date = load_date or load_time.date()
    present = set(df.columns)
    values, checks = [], []
    for c in WAREHOUSE_SPECS[table]:
        if c.name in present:
            given = F.col(c.name)
            cast = given.try_cast(c.dtype)
            checks.append(F.when(given.isNotNull() & cast.isNull(), F.lit(f"{c.name}: does not fit {c.dtype.simpleString()}")))
            if isinstance(c.dtype, T.NumericType):
                exact = given.try_cast("decimal(38,10)")
                checks.append(F.when(exact != cast.cast("decimal(38,10)"), F.lit(f"{c.name}: changed by {c.dtype.simpleString()}")))
            if c.max_len is not None:
                checks.append(F.when(F.length(given.cast("string")) > c.max_len, F.lit(f"{c.name}: longer than {c.max_len}")))
            values.append(cast.alias(c.name))
        else:
            values.append(_default(c.default, c.dtype, load_date, load_time).alias(c.name))
    reason = F.concat_ws("; ", *checks) if checks else F.lit("")
    tagged = df.select("*", reason.alias("reject_reason"))
    ok = tagged.where(F.col("reject_reason") == "").select(*values)
    rejected = tagged.where(F.col("reject_reason") != "")
    return ok, rejected
