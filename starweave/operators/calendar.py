"""The calendar dimension: one row per day, both ends included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.specs import CALENDAR_END, CALENDAR_START


def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Days from ``start`` to ``end`` with their parts.

    ``date_key`` counts days from the day before ``start`` (so 2015-01-01 is 1).
    Weekdays run Monday = 0 to Sunday = 6; the week is the ISO week, shown beside
    the calendar year (2016-01-01 is week 53 of 2016). Names are full English names.
    """
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, n, numPartitions=1).select(d.alias("full_date"), (F.col("id") + 1).cast("int").alias("date_key"))
    dow = F.weekday("full_date")
    return days.select(
        "date_key",
        "full_date",
        dow.cast("smallint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").cast("smallint").alias("day_of_month"),
        F.dayofyear("full_date").cast("smallint").alias("day_of_year"),
        F.weekofyear("full_date").cast("smallint").alias("week_of_year"),
        F.month("full_date").cast("smallint").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("smallint").alias("quarter"),
        F.year("full_date").cast("smallint").alias("year"),
        (dow >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
