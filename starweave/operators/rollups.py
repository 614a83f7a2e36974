"""Per-order and per-zip rollups that set the grain before a join.

Each is a grouped aggregation with a map-side partial step, so a hot order or zip
prefix is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import round_half_away
from starweave.operators.reduce import latest_per_key


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total value, most instalments, greatest type, number of payments.

    Payments are first reduced to their latest filed row per (order_id,
    payment_sequential). The three values are chosen independently: the type is
    the greatest non-NULL text in code-point order, so 'voucher' beats
    'credit_card' whatever the amounts.
    """
    reduced = latest_per_key(
        payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "file_date"),
        ["order_id", "payment_sequential"],
    )
    return reduced.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.max("payment_type").alias("payment_type"),
        F.count(F.lit(1)).alias("payments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score rounded half away from zero, and review count.

    Reviews are first reduced to their latest filed row per (review_id, order_id),
    so a review id filed against two orders counts for both.
    """
    reduced = latest_per_key(
        reviews.select("review_id", "order_id", "review_score", "file_date"), ["review_id", "order_id"]
    )
    return reduced.groupBy("order_id").agg(
        round_half_away(F.avg("review_score"), 0).cast("smallint").alias("review_score"),
        F.count(F.lit(1)).alias("reviews"),
    )


def geo_centroid(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix (exact text); every point counts."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("points"),
    )
