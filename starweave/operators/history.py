"""Reports that compare versions of a member, or follow orders and customers over time.

Members have few versions and orders few filed states, so what changes is worked out
per member or order first; the order lines then need one join to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.reports import not_cancelled

SETTLED_STATUSES = ("delivered", "canceled", "unavailable")
BEGINNING = "0001-01-01"


def customer_key_history(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each line's customer version when it was loaded beside the version current now."""
    current = dim_customer.where("is_current").select(
        "customer_id",
        F.col("customer_key").alias("current_customer_key"),
        F.col("effective_date").alias("current_effective_date"),
        F.col("customer_state").alias("current_state"),
    )
    versions = dim_customer.select(
        "customer_id",
        "customer_key",
        F.col("effective_date").alias("loaded_effective_date"),
        F.col("customer_state").alias("loaded_state"),
    ).join(current, "customer_id")
    return fact.join(versions, "customer_key").select(
        "order_id",
        "order_item_id",
        "customer_id",
        F.col("customer_key").alias("loaded_customer_key"),
        "loaded_effective_date",
        "loaded_state",
        "current_customer_key",
        "current_effective_date",
        "current_state",
        (~F.col("loaded_state").eqNullSafe(F.col("current_state"))).alias("state_changed"),
        "price",
        "order_status",
    )


def revenue_moves(history: DataFrame) -> DataFrame:
    """Lines and revenue per pair of the state a line was loaded with and the current one."""
    return history.groupBy("loaded_state", "current_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")
    )


def _versions_by_key(dim: DataFrame, member: str, key: str) -> DataFrame:
    """For every key of a Type 2 dimension, all versions of its member and their dates.

    A member's first version also covers the time before it.
    """
    firsts = dim.groupBy(member).agg(F.min("effective_date").alias("_first"))
    starts = F.when(F.col("effective_date") > F.col("_first"), F.col("effective_date")).otherwise(F.to_date(F.lit(BEGINNING)))
    versions = dim.join(firsts, member).select(
        member, F.col(key).alias("_valid_key"), starts.alias("_from"), F.col("expiry_date").alias("_to")
    )
    return dim.select(member, key).join(versions, member).drop(member)


def keys_of_purchase_date(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """The fact with each line's customer and product version of its purchase date.

    All other columns stay. A purchase older than a member's first version takes that one.
    """
    days = F.broadcast(dim_date.select(F.col("date_key").alias("order_purchase_date_key"), "full_date"))
    x = fact.join(days, "order_purchase_date_key")
    for dim, member, key in ((dim_customer, "customer_id", "customer_key"), (dim_product, "product_id", "product_key")):
        x = (
            x.join(_versions_by_key(dim, member, key), key)
            .where(F.col("full_date").between(F.col("_from"), F.col("_to")))
            .withColumn(key, F.col("_valid_key"))
            .drop("_valid_key", "_from", "_to")
        )
    return x.select(*fact.columns)


def order_backlog(orders: DataFrame) -> DataFrame:
    """Open and overdue orders per calendar day and status, from the first file to the last.

    A filed row holds until the order's next one. Only the days on which an order enters
    or leaves a group are counted; running sums of them give the days between, so an
    order that stays open for years costs no more than one that settles at once.
    """
    status = F.lower(F.trim("order_status"))
    filed = orders.groupBy("order_id", "file_date").agg(
        F.max(F.struct(status.alias("status"), F.to_date("order_estimated_delivery_date").alias("due"))).alias("row")
    )
    after_last = F.date_add(F.lit(orders.agg(F.max("file_date")).first()[0]), 1)
    following = F.lead("file_date").over(Window.partitionBy("order_id").orderBy("file_date"))
    spans = filed.select(
        F.col("row.status").alias("order_status"),
        F.col("file_date").alias("start"),
        F.coalesce(following, after_last).alias("end"),
        F.greatest("file_date", F.date_add("row.due", 1)).alias("late"),
        F.col("row.due").isNotNull().alias("has_due"),
    ).where(F.col("order_status").isNull() | ~F.col("order_status").isin(*SETTLED_STATUSES))
    overdue = F.when(F.col("has_due") & (F.col("late") < F.col("end")), 1).otherwise(0)

    def event(day: str, opened: int, late: int):
        return F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), (overdue * late).alias("late"))

    events = spans.select("order_status", F.inline(F.array(event("start", 1, 0), event("late", 0, 1), event("end", -1, -1))))
    changes = events.groupBy("order_status", "day").agg(F.sum("opened").alias("opened"), F.sum("late").alias("late"))
    by_day = Window.partitionBy("order_status").orderBy("day")  # at most one row per day
    levels = changes.select(
        "order_status",
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        F.sum("opened").over(by_day).alias("open_orders"),
        F.sum("late").over(by_day).alias("overdue_orders"),
    ).where("open_orders > 0")
    return levels.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("snapshot_date"),
        "order_status",
        "open_orders",
        "overdue_orders",
    )


def cohort_retention(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of first purchase and months since then."""
    months = F.broadcast(
        dim_date.select(F.col("date_key").alias("order_purchase_date_key"), F.trunc("full_date", "month").alias("month"))
    )
    lines = not_cancelled(fact).join(months, "order_purchase_date_key")
    # an order belongs to one customer and one month, so its count can be summed later
    active = lines.join(dim_customer.select("customer_key", "customer_id"), "customer_key").groupBy(
        "customer_id", "month"
    ).agg(F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = active.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    # everyone in a cohort buys in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        "orders",
        "revenue",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
