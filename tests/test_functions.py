import datetime as dt

from pyspark.sql import functions as F

from starweave.functions.columns import lateness_bucket, row_hash
from starweave.operators.calendar import build_dim_date


def test_row_hash_known_value_and_laws(spark):
    df = spark.createDataFrame(
        [("alpha", "AA", "1001"), (None, "AA", "1001"), ("", "AA", "1001"), ("ab", "c", ""), ("a", "bc", "")],
        "city string, state string, zip string",
    )
    h = [r[0] for r in df.select(row_hash("city", "state", "zip")).collect()]
    assert h[0] == "17a4e3dc43b9023c1256ee8119c49306"
    assert h[1] == h[2]  # NULL hashes like empty text
    assert h[3] == h[4]  # no separator between values


def test_decimal_hash_uses_column_scale(spark):
    df = spark.createDataFrame([(100,), (150,)], "w int").select(F.col("w").cast("decimal(10,2)").alias("w"))
    got = [r[0] for r in df.select(F.col("w").cast("string")).collect()]
    assert got == ["100.00", "150.00"]


def test_lateness_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 3, 4, 7, 8, None]], "d int")
    got = [r[0] for r in df.select(lateness_bucket("d")).collect()]
    assert got == ["Early", "Early", "On Time", "On Time", "Slightly Late", "Slightly Late", "Late (7+ days)", None]


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 2192
    assert cal.where("is_weekend").count() == 626
    assert not cal.where("is_holiday").count()
    r = cal.where(F.col("full_date") == F.lit(dt.date(2016, 1, 1))).first()
    assert (r.date_key, r.day_of_week, r.day_name, r.week_of_year, r.year) == (366, 4, "Friday", 53, 2016)
    r = cal.where(F.col("full_date") == F.lit(dt.date(2018, 12, 31))).first()
    assert (r.date_key, r.day_of_week, r.week_of_year, r.year, r.month_name) == (1461, 0, 1, 2018, "December")
