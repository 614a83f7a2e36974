"""Feeds as single files, folders of parts and later files; CSV extracts; restarts of streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starweave.jobs import blocks
from starweave.operators.facts import LINE_KEY
from starweave.plans.load import warehouse_load
from starweave.plans.storage import new_run_dir
from starweave.sources.raw import Feeds
from starweave.streaming import loads as S

LOADED_AT = dt.datetime(2019, 2, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(df, folder, name, parts=3):
    df.repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_stream_reads_a_folder_of_parts_and_later_files_like_a_batch(spark, small_dir, tmp_path):
    orders = Feeds.read(spark, small_dir)["shop_orders"]
    middle = F.lit(dt.date(2018, 1, 1))
    _write(orders.where(F.col("file_date") < middle), tmp_path, "shop_orders")
    _write(orders.where(F.col("file_date") >= middle), tmp_path, "shop_orders-later")
    expected = _rows(blocks.order_status_upsert(spark, small_dir))
    assert expected
    assert _rows(blocks.order_status_upsert(spark, str(tmp_path))) == expected
    root = new_run_dir(spark, "test-stream-orders")
    assert _rows(S.stream_order_status_upsert(spark, str(tmp_path), root)) == expected


def test_customer_stream_goes_on_with_files_added_between_runs(spark, small_dir, tmp_path):
    f = Feeds.read(spark, small_dir)
    customers, middle = f["shop_customers"], F.lit(dt.date(2018, 1, 1))
    _write(f["geolocation"], tmp_path, "geolocation")
    _write(customers.where(F.col("file_date") < middle), tmp_path, "shop_customers")
    root = new_run_dir(spark, "test-stream-customers")
    key = ["customer_id", "effective_date", "customer_key"]
    first = set(_rows(S.stream_dim_customer(spark, str(tmp_path), root).select(*key)))
    _write(customers.where(F.col("file_date") >= middle), tmp_path, "shop_customers-later")
    second = S.stream_dim_customer(spark, str(tmp_path), root)
    assert first and first < set(_rows(second.select(*key)))
    full = blocks.build_dim_customer(spark, small_dir).drop("customer_key")
    assert _rows(second.select(*full.columns)) == _rows(full)
    assert _rows(S.stream_dim_customer(spark, str(tmp_path), root)) == _rows(second)


def test_a_line_sent_again_in_a_later_run_counts_once(spark, small_dir, tmp_path):
    f = Feeds.read(spark, small_dir)
    for name in ("shop_orders", "order_items"):
        _write(f[name], tmp_path, name)
    root = new_run_dir(spark, "test-stream-daily")
    daily = _rows(S.stream_daily_revenue_watermark(spark, str(tmp_path), root))
    late = _rows(S.stream_late_rows_quarantine(spark, str(tmp_path), root))
    assert daily and late
    # made-up repeats: every line once more, filed 60 days later
    _write(f["order_items"].withColumn("file_date", F.date_add("file_date", 60)), tmp_path, "order_items-again")
    assert _rows(S.stream_daily_revenue_watermark(spark, str(tmp_path), root)) == daily
    again = S.stream_late_rows_quarantine(spark, str(tmp_path), root)
    assert _rows(again) == late
    assert again.groupBy(*LINE_KEY).count().where("count > 1").isEmpty()
