"""Reading the raw extract feeds with their declared schemas.

A ``Feeds`` object holds one lazily read DataFrame per raw table. ``filed_through``
gives the staging as it stood on an extract day: the growing feeds restricted to
rows filed up to that day (a filter that Parquet pushes down to the scan), the two
reference tables whole.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.specs import GROWING_TABLES, RAW_SCHEMAS, RAW_TABLES


def raw_path(raw_dir: str, name: str, suffix: str = "parquet") -> str:
    """Pattern of a feed's files: ``<name>.parquet`` and later ones, ``<name>-<anything>.parquet``.

    Each may be one file or a folder of part files. Batch reads and streams both use it.
    """
    return os.path.join(raw_dir, f"{name}{{,-*}}.{suffix}")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(raw_dir, name))


class Feeds(Mapping):
    """The nine raw tables as DataFrames, optionally cut at an extract day.

    A table given as a function is read when it is first asked for, so a job needs
    only the feeds that it uses.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        self._tables = dict(tables)

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str, names: Iterable[str] = RAW_TABLES) -> "Feeds":
        return cls({n: partial(read_raw, spark, raw_dir, n) for n in names})

    def __getitem__(self, name: str) -> DataFrame:
        if callable(self._tables[name]):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Feeds":
        return Feeds({**self._tables, **tables})

    def filed_through(self, day: dt.date) -> "Feeds":
        """Growing feeds cut to rows filed on or before ``day``."""
        return Feeds(
            {
                n: (df.where(F.col("file_date") <= F.lit(day)) if n in GROWING_TABLES else df)
                for n, df in self.items()
            }
        )

    def filed_between(self, first: dt.date, last: dt.date) -> "Feeds":
        """Growing feeds cut to rows filed on the days from ``first`` to ``last``."""
        return Feeds(
            {
                n: (df.where(F.col("file_date").between(F.lit(first), F.lit(last))) if n in GROWING_TABLES else df)
                for n, df in self.items()
            }
        )

    def filed_before(self, day: dt.date) -> "Feeds":
        return Feeds(
            {
                n: (df.where(F.col("file_date") < F.lit(day)) if n in GROWING_TABLES else df)
                for n, df in self.items()
            }
        )


def extract_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct file dates over the growing feeds (one row per extract day)."""
    days = None
    for n in GROWING_TABLES:
        if n in feeds:
            d = feeds[n].select("file_date").distinct()
            days = d if days is None else days.unionByName(d)
    return days.distinct()


def newest_file_day(feeds: Mapping[str, DataFrame]) -> dt.date:
    """The latest file date of the growing feeds; the day before all others if they are empty."""
    newest = None
    for name in GROWING_TABLES:
        day = feeds[name].agg(F.max("file_date").alias("day"))
        newest = day if newest is None else newest.unionByName(day)
    return newest.agg(F.max("day")).first()[0] or dt.date.min
