"""The models on held-out orders, against simple predictions from the training orders."""

import pytest
from pyspark.sql import functions as F

from starweave.jobs import models as jobs
from starweave.operators import models as M
from starweave.sources.raw import Feeds


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_transit_days_are_as_good_as_the_median_of_the_state(spark, data_root, size):
    folder = f"{data_root}/{size}"
    f = Feeds.read(spark, folder)
    orders = M.transit_features(f["shop_orders"], f["order_items"], f["products"], f["shop_customers"], f["sellers"])
    orders = orders.select("order_id", "customer_state", "target").toPandas()
    held_out = orders.order_id.str[-1].isin(list("cdef"))
    train, test = orders[~held_out], orders[held_out]
    typical = test.customer_state.map(train.groupby("customer_state").target.median()).fillna(train.target.median())
    got = jobs.delivery_time_model(spark, folder).toPandas().set_index("order_id").predicted_days
    assert sorted(got.index) == sorted(test.order_id)
    error = (test.target - test.order_id.map(got)).abs().mean()
    assert error <= 1.05 * (test.target - typical).abs().mean()


def test_low_reviews_rank_above_others(spark, small_dir):
    got = jobs.review_score_model(spark, small_dir)
    reviews = Feeds.read(spark, small_dir)["order_reviews"]
    worst = reviews.groupBy("order_id").agg(F.max("review_score").alias("best"))
    mean = {r["low"]: r["p"] for r in got.join(worst, "order_id").groupBy((F.col("best") <= 2).alias("low")).agg(F.avg("p_low").alias("p")).collect()}
    assert got.where("p_low not between 0 and 1").isEmpty()
    assert mean[True] > mean[False]


def test_every_customer_with_orders_has_a_segment(spark, small_dir):
    got = jobs.customer_rfm_segments(spark, small_dir)
    customers = Feeds.read(spark, small_dir)["shop_orders"].select("customer_id").distinct()
    assert got.count() == customers.count()
    assert got.where("segment not between 0 and 3").isEmpty()
