"""Loads that refuse rows breaking a constraint, and SQL over what they stored."""

import datetime as dt

from pyspark.sql import functions as F

from starweave.operators.facts import LINE_KEY, latest_orders
from starweave.plans.load import checked_load
from starweave.plans.sql import query
from starweave.plans.storage import Warehouse, new_run_dir
from starweave.sources.raw import Feeds
from starweave.specs import WAREHOUSE_SPECS


def test_checked_load_refuses_rows_and_lists_every_broken_rule(spark, small_dir):
    f = Feeds.read(spark, small_dir)
    seller = f["sellers"].orderBy("file_date", "seller_id").first()
    # made-up faults: an earlier seller row with a long city, a long payment type, a long
    # status, a moved customer with a long state, and a payment beyond the column's size
    early = spark.createDataFrame([(seller.seller_id, "12345", "x" * 101, "SP", dt.date(2016, 1, 1))], f["sellers"].schema)
    moved = f["shop_customers"].orderBy("customer_id").limit(1).withColumn("customer_state", F.lit("SAO")).withColumn("file_date", F.lit(dt.date(2019, 3, 1)))
    payments = f["order_payments"].orderBy("order_id", "payment_sequential", "file_date")
    odd = payments.limit(1).withColumn("payment_type", F.lit("z" * 31))
    large = payments.limit(30).withColumn("payment_value", F.lit("99999999.99").cast("decimal(10,2)"))
    large = large.unionByName(large.withColumn("payment_sequential", F.lit(90).cast("smallint")))
    orders = f["shop_orders"].withColumn("order_status", F.when(F.substring("order_id", 1, 1) == "a", F.lit("s" * 21)).otherwise(F.col("order_status")))
    f = f.replace(
        sellers=f["sellers"].unionByName(early),
        shop_customers=f["shop_customers"].unionByName(moved),
        order_payments=f["order_payments"].unionByName(odd).unionByName(large),
        shop_orders=orders,
    )
    wh = Warehouse(spark, new_run_dir(spark, "test-gate"))
    audit = {r.table_name: r for r in checked_load(f, wh, "batch_full", dt.datetime(2019, 2, 1)).collect()}
    refused = {tuple(r) for r in wh.read("refused_rows").collect()}

    assert ("dw.dim_seller", seller.seller_id, "seller_city", "too_long") in refused
    assert ("dw.dim_payment_type", "z" * 31, "payment_type", "too_long") in refused
    assert ("dw.dim_customer", moved.first().customer_id, "customer_state", "too_long") in refused
    long_states = {r.seller_id for r in f["sellers"].collect() if len(r.seller_state) > 2}
    assert {k for t, k, c, _ in refused if (t, c) == ("dw.dim_seller", "seller_state")} == long_states
    assert {r for t, _, c, r in refused if (t, c) == ("dw.fact_orders", "payment_value")} == {"too_large"}
    assert {r for t, _, c, r in refused if (t, c) == ("dw.fact_orders", "order_status")} == {"too_long"}

    for table, columns in WAREHOUSE_SPECS.items():  # nothing stored breaks its schema
        rows = wh.read(table)
        for c in columns:
            if c.required:
                assert rows.where(F.col(c.name).isNull()).isEmpty(), (table, c.name)
            if c.max_len:
                assert rows.where(F.char_length(c.name) > c.max_len).isEmpty(), (table, c.name)
    stored = wh.read("dim_seller").where(F.col("seller_id") == seller.seller_id).collect()
    assert [s.seller_city for s in stored] == [seller.seller_city] or len(seller.seller_state) > 2
    assert wh.read("dim_customer").where(F.col("customer_id") == moved.first().customer_id).where("is_current and customer_state = 'SAO'").isEmpty()

    lines = f["order_items"].select(*LINE_KEY).distinct().join(latest_orders(f["shop_orders"]), "order_id").count()
    fact = audit["dw.fact_orders"]
    assert fact.rows_inserted + fact.rows_skipped == lines and fact.rows_inserted == wh.read("fact_orders").count()
    assert len({k for t, k, _, _ in refused if t == "dw.fact_orders"}) <= fact.rows_skipped


def test_sql_sees_one_set_of_tables_and_keeps_it(spark, small_dir):
    first, second = (Warehouse(spark, new_run_dir(spark, "test-sql")) for _ in range(2))
    assert query(first, "SELECT count(*) AS n, sum(price) AS s FROM dw.fact_orders").first() == (0, None)
    f = Feeds.read(spark, small_dir)
    checked_load(f, first, "it's a batch", dt.datetime(2019, 2, 1))
    reports = {
        "months": "SELECT d.year, d.month_name, SUM(f.price) AS revenue FROM dw.fact_orders f JOIN dw.dim_date d ON f.order_purchase_date_key = d.date_key GROUP BY d.year, d.month_name",
        "categories": "SELECT p.product_category, ROUND(AVG(f.review_score), 2) AS score FROM dw.fact_orders f JOIN dw.dim_product p ON f.product_key = p.product_key WHERE p.is_current = TRUE GROUP BY p.product_category ORDER BY score DESC LIMIT 20",
        "audit": "SELECT table_name, rows_inserted FROM dw.etl_audit_log ORDER BY run_at DESC, log_id DESC LIMIT 50",
        "returns": "SELECT * FROM dw.fact_returns",
    }
    found = {name: query(first, text) for name, text in reports.items()}
    assert query(second, "SELECT count(*) FROM dw.dim_date").first()[0] == 0  # the views now name another warehouse
    counts = {name: frame.count() for name, frame in found.items()}
    assert counts["audit"] == 6 and counts["returns"] == 0 and counts["months"] > 12 and counts["categories"] > 5
