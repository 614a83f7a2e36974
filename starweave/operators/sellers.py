"""How sellers perform: handing parcels over, delivering as promised, satisfying customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import lateness_days
from starweave.operators.facts import LINE_KEY, latest_orders
from starweave.operators.reduce import latest_per_key
from starweave.operators.rollups import review_rollup


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame, days_allowed: int = 3) -> DataFrame:
    """Per seller and purchase month: lines, orders, late handovers and deliveries, mean review.

    A delivery is late when it comes more than ``days_allowed`` days after the estimate.
    An order's review counts once for each seller with a line in it. Lines without an
    order are left out; orders without a purchase date have a NULL month.

    Lines are first summed per order, where they lie after the join, so a seller with
    very many lines reaches the last shuffle as a few partial sums.
    """
    columns = [*LINE_KEY, "product_id", "seller_id", "price", "freight_value", "shipping_limit_date", "file_date"]
    lines = latest_per_key(items.select(*columns), LINE_KEY).select("order_id", "seller_id", "shipping_limit_date")
    headers = latest_orders(orders).select(
        "order_id",
        F.trunc("order_purchase_timestamp", "month").alias("month"),
        F.coalesce(F.lower(F.trim("order_status")) == "canceled", F.lit(False)).alias("canceled"),
        F.col("order_delivered_carrier_date").alias("handed_over"),
        lateness_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"),
    )
    scores = review_rollup(reviews).select("order_id", F.col("review_score").cast("double").alias("score"))
    per_order = (
        lines.join(headers, "order_id")
        .groupBy("order_id", "seller_id", "month")
        .agg(
            F.count("*").alias("lines"),
            F.max("canceled").alias("canceled"),
            F.count("handed_over").alias("handed_over"),
            F.count_if(F.col("handed_over") > F.col("shipping_limit_date")).alias("late_handovers"),
            F.count("days_late").alias("delivered"),
            F.count_if(F.col("days_late") > days_allowed).alias("late_deliveries"),
        )
        .join(scores, "order_id", "left")
    )
    return per_order.groupBy("seller_id", "month").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("orders"),
        F.count_if("canceled").alias("canceled_orders"),
        *[F.sum(c).alias(c) for c in ("handed_over", "late_handovers", "delivered", "late_deliveries")],
        F.avg("score").alias("avg_review"),
    )
