"""A hot key holding a third of the rows, and a line re-sent many times, give the
same results as a plain count; nothing is dropped to escape the skew."""

import datetime as dt

from pyspark.sql import functions as F

from starweave.operators.approx import top_sellers
from starweave.operators.facts import latest_lines
from starweave.operators.rollups import payment_rollup


def _items(spark):
    # made-up order lines for the test: seller "hot" holds a third of the lines,
    # line (o0, 1) is re-sent 200 times on two days, one price is NULL
    rows = []
    for i in range(600):
        seller = "hot" if i % 3 == 0 else f"s{i % 17}"
        rows.append((f"o{i}", 1, f"p{i % 5}", seller, dt.datetime(2018, 1, 1), None if i == 7 else 10.0 + i, 1.0, dt.date(2018, 1, 1 + i % 20)))
    for k in range(200):
        rows.append(("o0", 1, "p0", "hot", dt.datetime(2018, 1, 1), 99.0, 1.0, dt.date(2018, 1, 1 + k % 2)))
    df = spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price double, freight_value double, file_date date",
    )
    return df.select(
        "order_id",
        F.col("order_item_id").cast("smallint").alias("order_item_id"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("freight_value").cast("decimal(10,2)").alias("freight_value"),
        "file_date",
    )


def test_hot_seller_counts_are_exact(spark):
    items = _items(spark)
    got = {r.seller_id: r.lines_estimate for r in top_sellers(items, 0.0).collect()}
    assert got["hot"] == 200  # 200 distinct lines, the 200 re-sends of o0 count once
    assert sum(got.values()) == 600


def test_resent_line_reduces_to_its_latest_row(spark):
    lines = latest_lines(_items(spark))
    assert lines.count() == 600
    o0 = lines.where("order_id = 'o0'").first()
    assert o0.file_date == dt.date(2018, 1, 2)
    assert lines.where(F.col("price").isNull()).count() == 1


def test_payment_rollup_hot_order(spark):
    # made-up payments for the test: one order with 5000 payment rows over 50 sequences
    rows = [("hot", k % 50, "voucher" if k % 2 else "credit_card", 1, 1.0, dt.date(2018, 1, 1 + k % 3)) for k in range(5000)]
    rows += [("cold", 1, None, 2, 5.0, dt.date(2018, 1, 1))]
    df = spark.createDataFrame(
        rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double, file_date date"
    ).select(
        "order_id",
        F.col("payment_sequential").cast("smallint").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("smallint").alias("payment_installments"),
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
        "file_date",
    )
    got = {r.order_id: r for r in payment_rollup(df).collect()}
    assert got["hot"].payments == 50 and float(got["hot"].payment_value) == 50.0
    assert got["hot"].payment_type == "voucher"
    assert got["cold"].payment_type is None
