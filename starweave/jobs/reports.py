"""Report jobs over the fully loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.common import dimension, feeds, fresh_warehouse, full_warehouse
from starweave.operators import activity
from starweave.operators import history as H
from starweave.operators import reports as R
from starweave.operators.sellers import seller_scorecard
from starweave.plans.audit import audit_log
from starweave.plans.refresh import refresh_reports
from starweave.plans.sql import query
from starweave.plans.storage import materialize

STATE_TRADE = """
SELECT s.seller_state, c.customer_state, d.year,
       COUNT(DISTINCT f.order_id) AS orders, COUNT(*) AS line_items, SUM(f.price) AS revenue
FROM dw.fact_orders f
JOIN dw.dim_seller s ON f.seller_key = s.seller_key
JOIN dw.dim_customer c ON f.customer_key = c.customer_key
JOIN dw.dim_date d ON f.order_purchase_date_key = d.date_key
GROUP BY s.seller_state, c.customer_state, d.year
"""


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue trend of non-cancelled lines, oldest month first."""
    wh = full_warehouse(spark, raw_dir)
    return R.monthly_revenue(wh.read("fact_orders"), wh.read("dim_date"))


def monthly_revenue_once_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue trend with each order's payment total counted once."""
    wh = full_warehouse(spark, raw_dir)
    return R.monthly_revenue_once_per_order(wh.read("fact_orders"), wh.read("dim_date"))


def weekday_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and lines per weekday of purchase."""
    wh = full_warehouse(spark, raw_dir)
    return R.weekday_revenue(wh.read("fact_orders"), wh.read("dim_date"))


def category_revenue_top20(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top twenty categories by delivered revenue on current product versions."""
    wh = full_warehouse(spark, raw_dir)
    return R.category_revenue_top20(wh.read("fact_orders"), wh.read("dim_product"))


def state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered revenue per customer state on current customer versions."""
    wh = full_warehouse(spark, raw_dir)
    return R.state_revenue(wh.read("fact_orders"), wh.read("dim_customer"))


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered lines and mean review per lateness bucket."""
    return R.delivery_performance(full_warehouse(spark, raw_dir).read("fact_orders"))


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lateness buckets per customer state, for a heat map."""
    wh = full_warehouse(spark, raw_dir)
    return R.delivery_performance_by_state(wh.read("fact_orders"), wh.read("dim_customer"))


def scd2_version_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with more than one version."""
    return R.version_audit(dimension(spark, raw_dir, "dim_product"), "product_id")


def customer_version_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with more than one version."""
    return R.version_audit(dimension(spark, raw_dir, "dim_customer"), "customer_id")


def seller_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per seller of non-cancelled lines."""
    wh = full_warehouse(spark, raw_dir)
    return R.seller_revenue(wh.read("fact_orders"), wh.read("dim_seller"))


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and payment value per rolled-up payment type."""
    wh = full_warehouse(spark, raw_dir)
    return R.payment_type_mix(wh.read("fact_orders"), wh.read("dim_payment_type"))


def stored_warehouse_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and revenue of the six business reports, refreshed over the stored warehouse."""
    return refresh_reports(full_warehouse(spark, raw_dir), fresh_warehouse(spark, "reports"))


def etl_audit_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole audit log of the full load, failed attempts included."""
    return audit_log(full_warehouse(spark, raw_dir)).orderBy("log_id")


def order_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open and overdue orders per day and status."""
    return H.order_backlog(feeds(spark, raw_dir)["shop_orders"])


def active_customers_rolling(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers buying on each day, in the 7 and the 30 days ending with it, and new ones."""
    return activity.active_customers(feeds(spark, raw_dir)["shop_orders"])


def distinct_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct customers per month, merged from stored bitmaps of each day."""
    visits = materialize(activity.purchase_days(feeds(spark, raw_dir)["shop_orders"]), "visits")
    daily = materialize(activity.daily_customer_bitmaps(visits), "customer-bitmaps")
    month = F.trunc("day", "month")
    return activity.merged_customers(daily, month).withColumnRenamed("period", "month")


def seller_scorecard_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines, orders, lateness and reviews of every seller per month."""
    f = feeds(spark, raw_dir)
    return seller_scorecard(f["shop_orders"], f["order_items"], f["order_reviews"])


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returning customers, orders and revenue per month of first purchase."""
    wh = full_warehouse(spark, raw_dir)
    return H.cohort_retention(wh.read("fact_orders"), wh.read("dim_date"), wh.read("dim_customer"))


def warehouse_sql(spark: SparkSession, raw_dir: str, text: str = STATE_TRADE) -> DataFrame:
    """A SQL query over the tables of the fully loaded warehouse; by default the trade between states."""
    return query(full_warehouse(spark, raw_dir), text)
