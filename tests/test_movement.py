"""Loads move each feed to the partition of its orders once. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starweave.operators.facts import fact_extract, static_keys
from starweave.operators.scd2 import scd2_merge
from starweave.plans import load
from starweave.plans.replay import _line_states, quarantine_history, replay_days
from starweave.plans.storage import Warehouse, materialize, new_run_dir
from starweave.sources.raw import Feeds
from starweave.specs import RAW_SCHEMAS

DAYS = [dt.date(2018, 1, d) for d in (1, 2, 3, 5)]


@pytest.fixture
def feeds(spark):
    """One order line filed without a price on the first day and with one on the last."""
    bought = dt.datetime(2018, 1, 1, 10)
    order = {"order_id": "o", "customer_id": "c", "order_purchase_timestamp": bought, "order_estimated_delivery_date": bought}
    line = {"order_id": "o", "order_item_id": 1, "product_id": "p", "seller_id": "s", "shipping_limit_date": bought}
    paid = {"order_id": "o", "payment_type": "voucher", "payment_installments": 1}
    rows = {
        "shop_orders": [order | {"order_status": f"step {d.day}", "file_date": d} for d in DAYS],
        "order_items": [line | {"file_date": DAYS[0]}, line | {"price": Decimal("5.00"), "file_date": DAYS[3]}],
        "order_payments": [
            paid | {"payment_sequential": 1, "payment_value": Decimal("9.00"), "file_date": DAYS[0]},
            paid | {"payment_sequential": 1, "payment_value": Decimal("3.00"), "file_date": DAYS[2]},
            paid | {"payment_sequential": 2, "payment_value": Decimal("2.50"), "file_date": DAYS[2]},
        ],
        "order_reviews": [{"review_id": f"r{n}", "order_id": "o", "review_score": n, "file_date": DAYS[1]} for n in (4, 5)],
        "shop_customers": [{"customer_id": "c", "customer_state": "AA", "customer_zip_code_prefix": "1", "file_date": DAYS[0]}],
        "products": [{"product_id": "p", "file_date": DAYS[0]}],
        "sellers": [{"seller_id": "s", "seller_city": "x", "seller_state": "AA", "seller_zip_code_prefix": "1", "file_date": DAYS[1]}],
    }
    return Feeds(
        {
            name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema)
            for name, schema in RAW_SCHEMAS.items()
        }
    )


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(order_id")


def test_replay_moves_lines_to_their_order_once(spark, feeds):
    wh = Warehouse(spark, new_run_dir(spark, "test-movement"))
    assert replay_days(feeds, wh) == DAYS
    fact = wh.read("fact_orders").first()
    assert (fact.etl_batch_id, fact.order_status, fact.price) == ("batch_20180105", "step 5", Decimal("5.00"))
    assert (fact.payment_value, fact.payment_installments, fact.review_score) == (Decimal("5.50"), 1, 5)
    waiting = quarantine_history(feeds, wh)
    assert _moves(waiting) == 1
    assert sorted((r.extract_date, r.reason, r.loaded_date) for r in waiting.collect()) == [
        (DAYS[0], "unknown_seller,price_missing", DAYS[3]),
        (DAYS[1], "price_missing", DAYS[3]),
        (DAYS[2], "price_missing", DAYS[3]),
    ]


def test_fact_extract_moves_each_feed_once(feeds):
    extract = fact_extract(*(feeds[n] for n in ("shop_orders", "order_items", "order_payments", "order_reviews")))
    assert _moves(extract) == 4
    row = extract.first()
    assert (row.price, row.payment_value, row.review_score) == (Decimal("5.00"), Decimal("5.50"), 5)


def test_load_looks_customers_up_by_order(spark, feeds, monkeypatch):
    stranger = feeds["shop_orders"].withColumns({"order_id": F.lit("o2"), "customer_id": F.lit("nobody")})
    line = feeds["order_items"].withColumn("order_id", F.lit("o2"))
    feeds = feeds.replace(shop_orders=feeds["shop_orders"].union(stranger), order_items=feeds["order_items"].union(line))
    resolve, extracts = load.resolve_extract, []
    monkeypatch.setattr(load, "resolve_extract", lambda lines, *dims: extracts.append(lines) or resolve(lines, *dims))
    wh = Warehouse(spark, new_run_dir(spark, "test-customers"))
    audit = load.warehouse_load(feeds, wh, "batch_full", dt.datetime(2019, 2, 1)).collect()
    keys = {(r.order_id, r.customer_key) for r in extracts[0].collect()}  # lines have keys before any other lookup
    assert keys == {("o", 1), ("o2", None)}
    assert [(r.order_id, r.customer_key) for r in wh.read("fact_orders").collect()] == [("o", 1)]
    assert (audit[-1].rows_inserted, audit[-1].rows_skipped) == (1, 1)
    assert {r.order_id for r in wh.read("waiting_order_items").collect()} == {"o2"}
    assert {r.customer_id for r in wh.read("waiting_shop_orders").collect()} == {"nobody"}


def test_quarantine_history_reads_what_the_replay_found(spark, feeds):
    wh = Warehouse(spark, new_run_dir(spark, "test-spells"))
    replay_days(feeds, wh, through=DAYS[1])
    replay_days(feeds, wh)
    waiting = quarantine_history(feeds, wh)
    assert "product_id" not in waiting._jdf.queryExecution().optimizedPlan().toString()  # lines are not resolved again
    assert sorted((r.extract_date, r.reason, r.loaded_date) for r in waiting.collect()) == [
        (DAYS[0], "unknown_seller,price_missing", DAYS[3]),
        (DAYS[1], "price_missing", DAYS[3]),
        (DAYS[2], "price_missing", DAYS[3]),
    ]


def test_known_sellers_move_as_keys(spark, feeds):
    wh = Warehouse(spark, new_run_dir(spark, "test-sellers"))
    replay_days(feeds, wh)
    dims = [wh.read(t) for t in ("dim_customer", "dim_product", "dim_seller")]
    states = _line_states(feeds, DAYS[0], DAYS[-1], None, *dims)
    assert _moves(states) == 1
    assert {(r.seller_id, r.seller_key) for r in states.collect()} == {(None, 1)}
    assert {r.seller_id for r in wh.read("fact_quarantine").collect()} == {"s"}


def test_lines_stay_where_they_are_for_their_seller(spark):
    lines = spark.createDataFrame([("s", "voucher")], "seller_id string, payment_type string")
    sellers = spark.createDataFrame([("s", 1)], "seller_id string, seller_key int")
    types = spark.createDataFrame([("voucher", 2)], "payment_type string, payment_type_key int")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the sellers were too many for Spark to broadcast unasked
    try:
        keyed = static_keys(lines, sellers, types)
        assert "SortMergeJoin" not in keyed._jdf.queryExecution().executedPlan().toString()
        assert [(r.seller_key, r.payment_type_key) for r in keyed.collect()] == [(1, 2)]
    finally:
        spark.conf.set(threshold, before)


def test_one_day_merge_leaves_the_dimension_where_it_is(spark):
    ids = spark.range(4000).select(F.md5(F.col("id").cast("string")).alias("id"), F.lit("x").alias("city"))
    first = ids.withColumn("file_date", F.lit(DAYS[0]))
    rows = materialize(first.union(ids.limit(1).select("id", F.lit("y"), F.lit(DAYS[1]))), "test-merge")
    dim = materialize(scd2_merge(None, rows.where(F.col("file_date") == DAYS[0]), "id", "key", ["city"]).dimension, "test-merge")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "30k")  # less than the feed and the dimension, more than the day's row
    try:
        merged = scd2_merge(dim, rows.where(F.col("file_date") == DAYS[1]), "id", "key", ["city"]).dimension
        assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
        assert (merged.count(), merged.where("is_current").count()) == (4001, 4000)
    finally:
        spark.conf.set(threshold, before)


def test_checked_load_writes_its_lines_once(spark, feeds, monkeypatch):
    feeds = feeds.replace(shop_orders=feeds["shop_orders"].withColumn("order_status", F.lit("far too long for a status")))
    write, written = load.materialize, []
    monkeypatch.setattr(load, "materialize", lambda rows, label: written.append(label) or write(rows, label))
    wh = Warehouse(spark, new_run_dir(spark, "test-checked"))
    load.checked_load(feeds, wh, "batch_full", dt.datetime(2019, 2, 1))
    assert written.count("fact-lines") == 1
    assert [(r.natural_key, r.column_name, r.rule) for r in wh.read("refused_rows").collect()] == [("o/1", "order_status", "too_long")]
    assert [(r.seller_id, r.reason) for r in wh.read("fact_quarantine").collect()] == [("s", "order_status too_long")]
    assert [(r.product_id, r.seller_id) for r in wh.read("waiting_order_items").collect()] == [("p", "s")]
    assert wh.read("fact_orders").count() == 0


def test_load_finds_orders_without_lines_beside_the_lines(spark, feeds, monkeypatch):
    alone = feeds["shop_orders"].withColumn("order_id", F.lit("o2"))
    paid = feeds["order_payments"].withColumn("order_id", F.lit("o3"))
    feeds = feeds.replace(shop_orders=feeds["shop_orders"].union(alone), order_payments=feeds["order_payments"].union(paid))
    resolve, extracts = load.resolve_extract, []
    monkeypatch.setattr(load, "resolve_extract", lambda lines, *dims: extracts.append(lines) or resolve(lines, *dims))
    wh = Warehouse(spark, new_run_dir(spark, "test-alone"))
    load.warehouse_load(feeds, wh, "batch_full", dt.datetime(2019, 2, 1))
    found = {(r.order_id, r.has_order, r.has_line) for r in extracts[0].collect()}
    assert found == {("o", True, True), ("o2", True, False), ("o3", False, False)}
    assert {r.order_id for r in wh.read("waiting_shop_orders").collect()} == {"o2"}
    assert {r.order_id for r in wh.read("waiting_order_payments").collect()} == {"o3"}
    assert wh.read("waiting_order_items").count() == 0


def test_load_moves_lines_with_keys_of_their_members(spark, feeds, monkeypatch):
    unknown = feeds["order_items"].withColumns({"order_item_id": F.lit(2).cast("smallint"), "seller_id": F.lit("nobody")})
    feeds = feeds.replace(order_items=feeds["order_items"].union(unknown))
    resolve, extracts = load.resolve_extract, []
    monkeypatch.setattr(load, "resolve_extract", lambda lines, *dims: extracts.append(lines) or resolve(lines, *dims))
    wh = Warehouse(spark, new_run_dir(spark, "test-members"))
    load.warehouse_load(feeds, wh, "batch_full", dt.datetime(2019, 2, 1))
    members = {(r.product_id, r.product_key, r.seller_id, r.seller_key) for r in extracts[0].collect()}
    assert members == {(None, 1, None, 1), (None, 1, "nobody", None)}
    assert [(r.product_id, r.seller_id) for r in wh.read("waiting_order_items").collect()] == [("p", "nobody")]
    assert [(r.product_key, r.seller_key) for r in wh.read("fact_orders").collect()] == [(1, 1)]
