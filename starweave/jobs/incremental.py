"""Jobs that change a warehouse over time: incremental loads, replays, returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import batch_label, midnight
from starweave.jobs.common import (
    FULL_BATCH_ID,
    FULL_LOADED_AT,
    feeds,
    fresh_warehouse,
    full_warehouse,
    replayed_warehouse,
)
from starweave.operators import history as H
from starweave.operators import reports as R
from starweave.operators.facts import with_cancel_date
from starweave.plans.audit import audit_log
from starweave.plans.load import incremental_load as apply_day
from starweave.plans.load import warehouse_load as full_load
from starweave.plans.refresh import load_returns, refresh_fact, replay_returns
from starweave.plans.replay import quarantine_history as replay_quarantine
from starweave.plans.replay import replay_days
from starweave.plans.storage import materialize
from starweave.sources.raw import Feeds, extract_days

LAST_BATCH_ID = "batch_last"
LAST_LOADED_AT = dt.datetime(2019, 2, 2)
RETURNS_BATCH_ID = "batch_returns"
REFRESH_BATCH_ID = "batch_refresh"


def last_extract_day(f: Feeds) -> dt.date:
    return extract_days(f).agg(F.max("file_date")).first()[0]


def incremental_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the warehouse from the rows filed before the last extract day, then
    apply that day as an incremental load; returns the day's six audit rows."""
    f = feeds(spark, raw_dir)
    day = last_extract_day(f)
    wh = fresh_warehouse(spark)
    full_load(f.filed_before(day), wh, FULL_BATCH_ID, FULL_LOADED_AT)
    return apply_day(f, wh, day, batch_label(day), midnight(day))


def audit_log_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full load, then the last extract day applied again on top; the whole audit log."""
    f = feeds(spark, raw_dir)
    wh = fresh_warehouse(spark)
    full_load(f, wh, FULL_BATCH_ID, FULL_LOADED_AT)
    apply_day(f, wh, last_extract_day(f), LAST_BATCH_ID, LAST_LOADED_AT)
    return audit_log(wh)


def incremental_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact table after replaying every extract day in order, as successive
    incremental loads, into a new warehouse."""
    wh = fresh_warehouse(spark, "replay")
    replay_days(feeds(spark, raw_dir), wh)
    return wh.read("fact_orders")


def etl_audit_recent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fifty newest audit rows of the replayed loads."""
    return R.etl_audit_recent(audit_log(replayed_warehouse(spark, raw_dir)))


def category_revenue_all_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category revenue of the replayed fact under the product versions it was loaded with."""
    wh = replayed_warehouse(spark, raw_dir)
    return R.category_revenue_all_versions(wh.read("fact_orders"), wh.read("dim_product"))


def fact_returns_load(spark: SparkSession, raw_dir: str, loaded_at: dt.datetime = FULL_LOADED_AT) -> DataFrame:
    """The returns fact (cancelled lines of the full load), written and audited in a warehouse of its own."""
    fact = full_warehouse(spark, raw_dir).read("fact_orders")
    return load_returns(fact, fresh_warehouse(spark, "returns"), RETURNS_BATCH_ID, loaded_at)


def fact_returns_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returns of the warehouse loaded day by day, with the day each order was cancelled.

    Orders cancelled after their lines were loaded are included.
    """
    wh, orders = replayed_warehouse(spark, raw_dir), feeds(spark, raw_dir)["shop_orders"]
    fact = wh.read("fact_orders")
    returns = replay_returns(fact, orders, wh.read("dim_date"), fresh_warehouse(spark, "returns"))
    lines = with_cancel_date(fact, orders).select(F.col("order_key").alias("return_key"), "order_item_id", "cancel_date")
    return returns.join(lines, "return_key")


def fact_orders_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The replayed fact with the statuses, deliveries, payments and reviews known now."""
    wh = replayed_warehouse(spark, raw_dir)
    target = fresh_warehouse(spark, "refreshed")
    return refresh_fact(wh.read("fact_orders"), wh, feeds(spark, raw_dir), target, REFRESH_BATCH_ID, FULL_LOADED_AT)


def quarantine_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines in quarantine after each replayed extract day, with the reason and the day they loaded."""
    return materialize(replay_quarantine(feeds(spark, raw_dir), replayed_warehouse(spark, raw_dir)), "quarantine-history")


def customer_key_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each replayed line's customer version beside the current one.

    Lines and revenue per pair of states are written as table ``revenue_moves``.
    """
    wh = replayed_warehouse(spark, raw_dir)
    history = materialize(H.customer_key_history(wh.read("fact_orders"), wh.read("dim_customer")), "customer-keys")
    fresh_warehouse(spark, "moves").write_snapshot("revenue_moves", H.revenue_moves(history))
    return history
