"""Model jobs: low-review risk, transit time and customer segments.

Each trains on orders whose id ends in hex 0-b and scores those ending in c-f;
the test metric is stored as a table beside the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs.common import feeds, fresh_warehouse
from starweave.operators import models as M
from starweave.plans.storage import materialize


def _stored(scored: DataFrame, metric: str, value: float) -> DataFrame:
    """Write predictions and their test metric as tables ``predictions`` and ``metrics`` of one folder."""
    spark = scored.sparkSession
    out = fresh_warehouse(spark, "scored")
    out.write_snapshot("metrics", spark.createDataFrame([(metric, value)], "metric string, value double").coalesce(1))
    predictions, _ = out.write_snapshot("predictions", scored)
    return predictions


def review_score_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Probability that a test order's review is low (1 or 2)."""
    f = feeds(spark, raw_dir)
    x = M.review_risk_features(
        f["shop_orders"], f["order_items"], f["order_payments"], f["order_reviews"], f["products"],
        f["shop_customers"], f["sellers"],
    )
    scored, auc = M.train_review_risk(materialize(x, "features"))
    return _stored(scored, "roc_auc", auc)


def delivery_time_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted transit days of test orders."""
    f = feeds(spark, raw_dir)
    x = M.transit_features(f["shop_orders"], f["order_items"], f["products"], f["shop_customers"], f["sellers"])
    scored, error = M.train_transit(materialize(x, "features"))
    return _stored(scored, "mean_absolute_error_days", error)


def customer_rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and money spent."""
    f = feeds(spark, raw_dir)
    features = M.rfm_features(f["shop_orders"], f["order_items"], f["order_payments"])
    return M.rfm_segments(materialize(features, "features"))
