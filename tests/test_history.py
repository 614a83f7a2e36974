"""Jobs over replayed warehouses, compared with loads of single days."""

import datetime as dt

from pyspark.sql import functions as F

from starweave.jobs import blocks, incremental, reports
from starweave.jobs.common import feeds, replayed_warehouse
from starweave.operators.facts import LINE_KEY, ORDER_COLUMNS, fact_extract, resolve_extract
from starweave.operators.geography import build_dim_geography
from starweave.plans.audit import audit_log
from starweave.plans.refresh import refresh_fact
from starweave.plans.replay import quarantine_history, replay_days
from starweave.plans.storage import Warehouse, materialize, new_run_dir
from starweave.sources.raw import extract_days

LOADED_AT = dt.datetime(2019, 2, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_history_equals_the_quarantine_of_single_days(spark, small_dir):
    f = feeds(spark, small_dir)
    # made-up delays: half of the sellers arrive 40 days late, some never
    late = F.when(F.col("seller_id") < "8", F.date_add("file_date", 40)).otherwise(F.col("file_date"))
    f = f.replace(sellers=f["sellers"].where("seller_id < 'e'").withColumn("file_date", late))
    wh = Warehouse(spark, new_run_dir(spark, "test-quarantine"))
    replay_days(f, wh)
    history = materialize(quarantine_history(f, wh))
    assert history.where("extract_date >= loaded_date").isEmpty()
    assert not history.where("loaded_date is null").isEmpty() and not history.where("loaded_date is not null").isEmpty()
    fact = wh.read("fact_orders")
    days = sorted(r[0] for r in extract_days(f).collect())
    for day in (days[len(days) // 4], days[len(days) // 2], days[-1]):
        known = f.filed_through(day)
        extract = fact_extract(*(known[t] for t in ("shop_orders", "order_items", "order_payments", "order_reviews")))
        sellers = wh.read("dim_seller").join(known["sellers"], "seller_id", "left_semi")
        customers, products = (
            # members filed by that day, whichever of their versions
            wh.read(t).where(F.col("effective_date") <= F.lit(day)).dropDuplicates([k]).withColumn("is_current", F.lit(True))
            for t, k in (("dim_customer", "customer_id"), ("dim_product", "product_id"))
        )
        state = resolve_extract(extract, wh.read("dim_date"), customers, products, sellers, wh.read("dim_payment_type"))
        loaded = fact.where(F.col("etl_loaded_at") <= F.lit(day))
        waiting = state.where("outcome = 'quarantined'").join(loaded, LINE_KEY, "left_anti")
        columns = [*LINE_KEY, "seller_id", "purchase_date", "reason"]
        got = history.where(F.col("extract_date") == F.lit(day)).select(*columns)
        assert _rows(got) == _rows(waiting.select(*columns))


def test_refreshed_fact_has_the_order_values_of_a_full_load(spark, small_dir):
    wh, f = replayed_warehouse(spark, small_dir), feeds(spark, small_dir)
    fact = wh.read("fact_orders")
    target = Warehouse(spark, new_run_dir(spark, "test-refresh"))
    new = refresh_fact(fact, wh, f, target, "b1", LOADED_AT)
    kept = [c for c in fact.columns if c not in ORDER_COLUMNS]
    assert new.columns == fact.columns and new.select(kept).exceptAll(fact.select(kept)).isEmpty()
    # payment type keys depend on the order in which the types arrived
    values = [*LINE_KEY, *(c for c in ORDER_COLUMNS if c != "payment_type_key")]
    full = blocks.build_fact_orders(spark, small_dir)
    both = new.join(full, LINE_KEY, "left_semi")
    assert both.count() > 0 and both.select(values).exceptAll(full.select(values)).isEmpty()
    again = refresh_fact(new, wh, f, target, "b2", LOADED_AT)
    assert again.exceptAll(new).isEmpty() and again.count() == fact.count()
    first, second = audit_log(target).orderBy("log_id").select("rows_updated", "rows_skipped").collect()
    assert first[0] > 0 and sum(first) == fact.count() and tuple(second) == (0, fact.count())


def test_customer_key_history_keeps_every_line(spark, small_dir):
    fact = replayed_warehouse(spark, small_dir).read("fact_orders")
    history = incremental.customer_key_history(spark, small_dir)
    keys = [*LINE_KEY, "price"]
    assert _rows(history.select(*LINE_KEY)) == _rows(fact.select(*LINE_KEY))
    assert history.select(keys).exceptAll(fact.select(keys)).isEmpty()
    assert history.where("loaded_effective_date > current_effective_date").isEmpty()
    moved = history.where("loaded_customer_key <> current_customer_key")
    assert not moved.isEmpty() and moved.where("loaded_effective_date = current_effective_date").isEmpty()


def test_geography_keeps_known_prefixes_and_keys(spark):
    # made-up places
    points = spark.createDataFrame(
        [("123", "  SÃO X", "SP", 1.0, 2.0), ("00123", "são x", "SP", 3.0, 4.0), ("9", None, "RJ", 5.0, 6.0)],
        "geolocation_zip_code_prefix string, geolocation_city string, geolocation_state string, "
        "geolocation_lat double, geolocation_lng double",
    )
    homes = spark.createDataFrame(
        [("00123", "a", "AC")], "customer_zip_code_prefix string, customer_city string, customer_state string"
    )
    sellers = spark.createDataFrame([("x1",), (None,)], "seller_zip_code_prefix string")
    old = spark.createDataFrame([(7, "x1"), (3, "gone")], "geography_key int, zip_code string")
    rows = {r["zip_code"]: tuple(r) for r in build_dim_geography(points, homes, sellers, old).collect()}
    assert rows["00123"][2:] == ("são x", "SP", 2.0, 3.0)
    assert rows["00009"][2:] == (None, None, 5.0, 6.0)
    assert rows["x1"] == (7, "x1", None, None, None, None) and rows["gone"][0] == 3
    assert sorted(r[0] for r in rows.values()) == [3, 7, 8, 9]


def test_full_audit_log_has_one_row_per_table(spark, small_dir):
    log = reports.etl_audit_log(spark, small_dir).collect()
    assert [r["table_name"] for r in log][-1] == "dw.fact_orders" and len(log) == 6
    assert all(r["status"] == "success" and not r["notes"] for r in log)
