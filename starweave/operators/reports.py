"""Reports over the star: revenue trends, category and state revenue, delivery
performance, version audits and the audit log.

Each is a filter, a join of the fact to a dimension, a grouped aggregation and
an order. The fact stays on the stream side of every join; the calendar is
bounded and broadcast, and other dimensions are left to adaptive execution,
which broadcasts them at run time when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import lateness_bucket, round_half_away

EXCLUDED_STATUSES = ("canceled", "unavailable")


def not_cancelled(fact: DataFrame) -> DataFrame:
    """Lines whose status is neither exactly 'canceled' nor 'unavailable' (NULL excluded)."""
    return fact.where(~F.col("order_status").isin(*EXCLUDED_STATUSES))


def _delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_status") == "delivered")


def _by_purchase_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = F.broadcast(dim_date.select("date_key", "year", "month_num", "month_name"))
    return not_cancelled(fact).join(cal, fact["order_purchase_date_key"] == cal["date_key"])


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, freight, payments, orders and lines per purchase month, oldest first.

    The order's payment total sits on each of its lines and is summed per line.
    """
    g = _by_purchase_month(fact, dim_date).groupBy("year", "month_num", "month_name").agg(
        F.sum("price").alias("gross_revenue"),
        F.sum("freight_value").alias("total_freight"),
        F.sum("payment_value").alias("total_payment_collected"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_items"),
    )
    return g.select(
        "year", "month_name", "month_num", "gross_revenue", "total_freight", "total_payment_collected",
        "order_count", "line_items",
    ).orderBy("year", "month_num")


def monthly_revenue_once_per_order(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """As ``monthly_revenue`` with each order's payment total counted once.

    Orders are first reduced to one row (their lines share payment and month),
    then joined back at month grain; no distinct-sum over decimals is needed.
    """
    lines = _by_purchase_month(fact, dim_date)
    per_month = lines.groupBy("year", "month_num", "month_name").agg(
        F.sum("price").alias("gross_revenue"),
        F.sum("freight_value").alias("total_freight"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_items"),
    )
    per_order = lines.groupBy("year", "month_num", "order_id").agg(F.max("payment_value").alias("pv"))
    paid = per_order.groupBy("year", "month_num").agg(F.sum("pv").cast("decimal(20,2)").alias("total_payment_collected"))
    g = per_month.join(paid, ["year", "month_num"], "left")
    return g.select(
        "year", "month_name", "month_num", "gross_revenue", "total_freight", "total_payment_collected",
        "order_count", "line_items",
    ).orderBy("year", "month_num")


def weekday_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and lines per purchase weekday (Monday 0 first), with revenue per distinct day."""
    cal = F.broadcast(dim_date.select("date_key", "day_of_week", "day_name", "is_weekend"))
    lines = not_cancelled(fact).join(cal, fact["order_purchase_date_key"] == cal["date_key"])
    g = lines.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_items"),
        F.sum("price").alias("gross_revenue"),
        F.count_distinct("order_purchase_date_key").alias("days"),
    )
    return g.select(
        "day_of_week", "day_name", "is_weekend", "order_count", "line_items", "gross_revenue", "days",
        round_half_away(F.col("gross_revenue") / F.col("days"), 2).cast("decimal(20,2)").alias("revenue_per_day"),
    ).orderBy("day_of_week")


def _category_groups(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"),
        round_half_away(F.avg("review_score"), 2).alias("avg_review"),
        round_half_away(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
    )


def _revenue_order(name: str):
    return [F.col("revenue").desc_nulls_first(), F.col(name).asc_nulls_first()]


def category_revenue_top20(fact: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """The k categories with the highest revenue among delivered lines on current products."""
    prod = dim_product.where("is_current").select("product_key", "product_category")
    g = _category_groups(_delivered(fact).join(prod, "product_key"))
    return g.orderBy(*_revenue_order("product_category")).limit(k)


def category_revenue_all_versions(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Category revenue of delivered lines under the product version they were loaded with."""
    prod = dim_product.select("product_key", "product_category")
    g = _category_groups(_delivered(fact).join(prod, "product_key"))
    return g.orderBy(*_revenue_order("product_category"))


def state_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered revenue per state of current customer versions, highest first."""
    cust = dim_customer.where("is_current").select("customer_key", "customer_state")
    g = _delivered(fact).join(cust, "customer_key").groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("price").alias("revenue"),
        round_half_away(F.avg("review_score"), 2).alias("avg_satisfaction"),
    )
    return g.orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_first())


def delivery_performance(fact: DataFrame) -> DataFrame:
    """Delivered lines with known lateness per bucket, best reviewed bucket first."""
    lines = _delivered(fact).where(F.col("delivery_days").isNotNull())
    g = lines.groupBy(lateness_bucket("delivery_days").alias("delivery_bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(F.avg("review_score"), 2).alias("avg_review"),
    )
    return g.orderBy(F.col("avg_review").desc_nulls_first(), F.col("delivery_bucket"))


def delivery_performance_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered lines per (customer state, lateness bucket) with mean review and share of the state."""
    cust = dim_customer.where("is_current").select("customer_key", "customer_state")
    lines = _delivered(fact).where(F.col("delivery_days").isNotNull()).join(cust, "customer_key")
    g = lines.groupBy("customer_state", lateness_bucket("delivery_days").alias("delivery_bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(F.avg("review_score"), 2).alias("avg_review"),
    )
    totals = g.groupBy("customer_state").agg(F.sum("orders").alias("_state_lines"))
    out = g.join(totals, "customer_state")
    return out.select(
        "customer_state",
        "delivery_bucket",
        "orders",
        "avg_review",
        round_half_away(F.col("orders") / F.col("_state_lines"), 4).alias("share"),
    ).orderBy("customer_state", "delivery_bucket")


def version_audit(dim: DataFrame, natural_key: str) -> DataFrame:
    """Members with more than one version: count, first and last effective date."""
    g = dim.groupBy(natural_key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_date").alias("first_seen"),
        F.max("effective_date").alias("last_changed"),
    )
    return g.where(F.col("versions") > 1).orderBy(F.col("versions").desc(), F.col(natural_key))


def etl_audit_recent(audit_log: DataFrame, n: int = 50) -> DataFrame:
    """The n newest audit rows, newest first; later appends first among equal times."""
    return audit_log.orderBy(F.col("run_at").desc(), F.col("log_id").desc()).limit(n).select(
        "batch_id", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status", "run_at"
    )


def seller_revenue(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Revenue, freight, orders and lines per seller of non-cancelled lines, highest first.

    The fact is aggregated on ``seller_key`` first (partial aggregation absorbs
    the seller holding a tenth of all lines) and only then joined to sellers.
    """
    g = not_cancelled(fact).groupBy("seller_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    out = g.join(dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key")
    return out.select("seller_id", "seller_state", "orders", "line_items", "revenue", "freight").orderBy(
        F.col("revenue").desc_nulls_first(), F.col("seller_id")
    )


def payment_type_mix(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Orders, once-per-order payment value and mean instalments per rolled-up payment type."""
    per_order = fact.groupBy("order_id").agg(
        F.max("payment_type_key").alias("payment_type_key"),
        F.max("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )
    ptype = dim_payment_type.select("payment_type_key", "payment_type")
    joined = per_order.join(ptype, "payment_type_key", "left")
    g = joined.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("payment_value"),
        round_half_away(F.avg("payment_installments"), 2).alias("avg_installments"),
    )
    return g.orderBy(F.col("orders").desc(), F.col("payment_type").asc_nulls_first())
