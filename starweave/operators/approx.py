"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), whose partial states
combine on the map side, so no group is ever collected whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.facts import LINE_KEY
from starweave.operators.reduce import earliest_per_key, latest_per_key

# Relative standard deviation requested from HyperLogLog++ (2.5% allowed; 1% asked).
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def distinct_customers_monthly(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per purchase (year, month)."""
    ts = F.col("order_purchase_timestamp")
    return orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def lateness_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of delivery lateness per purchase month.

    Orders are reduced to their latest row; only status exactly 'delivered' with
    both dates present count.
    """
    latest = latest_per_key(orders, ["order_id"])
    kept = latest.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    ts = F.col("order_purchase_timestamp")
    q = F.percentile_approx(late, [0.5, 0.9, 0.99], accuracy)
    g = kept.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select(
        "year",
        "month",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of distinct order lines.

    Lines are reduced to their earliest row (its seller); counting lines per
    seller is a partially aggregated group-by whose output has one row per
    seller, so the counts are exact and the hot seller is combined map-side.
    The total line count is one scalar read back before the share filter.
    """
    lines = earliest_per_key(items.select(*LINE_KEY, "seller_id", "file_date"), LINE_KEY).select("seller_id")
    per_seller = lines.groupBy("seller_id").agg(F.count(F.lit(1)).cast("double").alias("lines_estimate"))
    total = float(per_seller.agg(F.sum("lines_estimate")).first()[0] or 0.0)
    shares = per_seller.select(
        "seller_id", "lines_estimate", (F.col("lines_estimate") / F.lit(total if total else 1.0)).alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= min_share).orderBy(F.col("lines_estimate").desc(), "seller_id")


def distinct_products_by_category(items: DataFrame, products: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products sold per (untranslated) category; NULL is a group."""
    latest = latest_per_key(products.select("product_id", "product_category_name", "file_date"), ["product_id"])
    sold = items.select("product_id").distinct().join(latest.select("product_id", "product_category_name"), "product_id")
    return sold.groupBy("product_category_name").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products_estimate")
    )
