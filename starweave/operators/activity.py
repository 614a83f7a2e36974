"""How many customers buy, exactly, per day, rolling period and month.

Distinct counts of different periods cannot be added up. Two ways avoid counting every
period anew from the orders: a visit counts from its day until the customer's next one
or the end of the period, so running sums give rolling counts; and one bitmap of customer
numbers per day can be stored and merged into any longer period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.keys import assign_keys
from starweave.operators.reduce import latest_per_key
from starweave.specs import CALENDAR_END, CALENDAR_START


def purchase_days(orders: DataFrame) -> DataFrame:
    """Each ``customer_id`` and calendar ``day`` with an order, by the newest row of each order."""
    rows = orders.select("order_id", "customer_id", "order_purchase_timestamp", "file_date")
    bought = latest_per_key(rows, ["order_id"]).select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    return bought.where(F.col("day").between(CALENDAR_START, CALENDAR_END)).distinct()


def active_customers(orders: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per day the customers active in the last so many days (``active_7d``), and new ones.

    Every day from the first order to the last has a row. Orders without a customer
    extend that range but count nobody. The orders are shuffled once by order and once
    by customer, whatever the number and length of the periods.
    """
    visits = purchase_days(orders)
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    one = F.col("customer_id").isNotNull().cast("int")
    spans = visits.select(
        "day",
        one.alias("one"),
        F.when(F.lag("day").over(by_customer).isNull(), one).otherwise(0).alias("new"),
        F.lead("day").over(by_customer).alias("next"),
    )
    names = [f"active_{n}d" for n in periods]

    def event(day: Column, bought: Column, new: Column, changes: dict[str, Column]) -> Column:
        counts = [changes.get(name, F.lit(0)).alias(name) for name in names]
        return F.struct(day.alias("day"), bought.alias("bought"), new.alias("new"), *counts)

    day, counted, nobody = F.col("day"), F.col("one"), F.lit(0)
    starts = event(day, day, F.col("new"), dict.fromkeys(names, counted))
    ends = [event(F.least(F.date_add(day, n), "next"), F.lit(None).cast("date"), nobody, {f"active_{n}d": -counted}) for n in periods]
    events = spans.select(F.inline(F.array(starts, *ends)))
    changes = events.groupBy("day").agg(F.max("bought").alias("bought"), *[F.sum(c).alias(c) for c in ("new", *names)])
    by_day = Window.orderBy("day")  # at most one row per calendar day
    levels = changes.select(
        F.col("day").alias("since"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        F.max("bought").over(Window.partitionBy()).alias("last"),
        "new",
        *[F.sum(c).over(by_day).alias(c) for c in names],
    ).where("since <= last")
    days = levels.withColumn("day", F.explode(F.sequence("since", F.least("until", "last"))))
    new = F.when(F.col("day") == F.col("since"), F.col("new")).otherwise(0)
    return days.select("day", *names, new.cast("long").alias("new_customers"))


def daily_customer_bitmaps(visits: DataFrame) -> DataFrame:
    """The customers of each ``day`` as bitmaps of 32,768 customer numbers each.

    Customers are numbered without gaps, so that few bitmaps are needed.
    """
    numbered = assign_keys(visits.where("customer_id is not null").select("customer_id").distinct(), ["customer_id"], "number", dtype="long")
    bucket = F.bitmap_bucket_number("number").alias("bucket")
    return (
        visits.join(numbered, "customer_id")
        .groupBy("day", bucket)
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))
    )


def merged_customers(daily: DataFrame, period: Column) -> DataFrame:
    """Exact number of distinct customers per ``period``, a column of the day, from daily bitmaps."""
    merged = daily.groupBy(period.alias("period"), "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    return merged.groupBy("period").agg(F.sum(F.bitmap_count("customers")).alias("customers"))
