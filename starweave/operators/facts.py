"""The order-line fact: extract, key resolution, quarantine, assembly and returns.

The extract reduces every feed to one row per business key and joins on
``order_id``. Lines, order headers, payments and reviews first move to the partition of
their order; the reductions and the three joins all happen there, so each feed is shuffled
once and no order's payments multiply its lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import lateness_days, present
from starweave.operators.dimensions import conform_to
from starweave.operators.keys import assign_keys
from starweave.operators.reduce import latest_per_key
from starweave.operators.rollups import payment_rollup, review_rollup

LINE_KEY = ["order_id", "order_item_id"]

#: Fact columns that depend on the order alone and may change after a line is loaded.
ORDER_COLUMNS = [
    "order_status",
    "order_delivered_date_key",
    "delivery_days",
    "payment_value",
    "payment_installments",
    "payment_type_key",
    "review_score",
]


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order's row from its latest extract file (the current-orders table)."""
    return latest_per_key(orders, ["order_id"])


def latest_lines(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id): its latest filed row."""
    columns = [*LINE_KEY, *_member_columns(items), "price", "freight_value", "file_date"]
    return latest_per_key(items.select(*columns), LINE_KEY)


def _member_columns(items: DataFrame) -> list[str]:
    return present(items.columns, ["product_id", "seller_id", "product_key", "seller_key"])


def _customer_column(rows: DataFrame) -> str:
    return "customer_key" if "customer_key" in rows.columns else "customer_id"


def order_outcomes(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame, without_header: bool = False
) -> DataFrame:
    """One row per order: its customer, latest status and dates, lateness, payment and review.

    The customer is named by ``customer_key`` where the order rows have it, else by ``customer_id``.
    Orders that only payments or reviews name give no row, unless ``without_header`` asks for
    them; ``has_order`` is then added, NULL for these.
    """
    orders, payments, reviews = (feed.repartition("order_id") for feed in (orders, payments, reviews))
    o = latest_orders(orders).select(
        "order_id",
        _customer_column(orders),
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        lateness_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_days"),
    )
    paid, reviewed = payment_rollup(payments).drop("payments"), review_rollup(reviews).drop("reviews")
    if without_header:
        # each part has a row per order at most, so the greatest value is the only one
        parts = o.withColumn("has_order", F.lit(True)).unionByName(paid, True).unionByName(reviewed, True)
        return parts.groupBy("order_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "order_id"])
    return o.join(paid, "order_id", "left").join(reviewed, "order_id", "left")


def fact_extract(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, unmatched: bool = False
) -> DataFrame:
    """One row per order line with dates, lateness and the order's payment and review.

    Orders without lines and lines without an order give no row, unless ``unmatched`` asks for
    them; ``has_order``, ``has_line`` and the line's ``file_date`` are then added. An order that
    only payments or reviews name is among those without lines. Lateness is the delivered date
    minus the estimated date, NULL when either is missing. Rows that went through
    ``keyed_orders`` or ``keyed_items`` keep the keys that they have.
    """
    outcomes = order_outcomes(orders, payments, reviews, without_header=unmatched)
    lines = latest_lines(items.repartition("order_id"))
    if unmatched:
        x = lines.withColumn("has_line", F.lit(True)).join(outcomes, "order_id", "full")
        x = x.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("has_order", "has_line")})
    else:
        x = lines.join(outcomes, "order_id")
    return x.select(
        "order_id",
        "order_item_id",
        _customer_column(orders),
        *_member_columns(items),
        "purchase_date",
        "delivered_date",
        "price",
        "freight_value",
        "payment_value",
        "payment_installments",
        "payment_type",
        "review_score",
        "order_status",
        "delivery_days",
        *(["has_order", "has_line", "file_date"] if unmatched else []),
    )


def role_date_keys(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Purchase and delivery date keys from the one calendar used in two roles.

    The calendar is bounded by its date range (a few thousand rows), so both
    lookups are broadcast; a date outside it gets a NULL key.
    """
    cal = F.broadcast(dim_date.select("full_date", "date_key"))
    purchase = cal.select(F.col("full_date").alias("_pd"), F.col("date_key").alias("order_purchase_date_key"))
    delivered = cal.select(F.col("full_date").alias("_dd"), F.col("date_key").alias("order_delivered_date_key"))
    out = lines.join(purchase, lines["purchase_date"] == F.col("_pd"), "left")
    out = out.join(delivered, out["delivered_date"] == F.col("_dd"), "left")
    return out.drop("_pd", "_dd")


def _with_customer_key(rows: DataFrame, dim_customer: DataFrame) -> DataFrame:
    current = dim_customer.where("is_current").select("customer_id", "customer_key")
    return rows.join(current, "customer_id", "left")


def keyed_orders(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Order rows with the key of their customer's current version (NULL when none) in place of its id.

    Orders are fewer and narrower than the lines made from them, so looking customers up here
    moves less data than ``current_keys`` does with finished lines.
    """
    keyed = _with_customer_key(orders, dim_customer)
    return keyed.select(*["customer_key" if c == "customer_id" else c for c in orders.columns])


def _with_product_key(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    current = dim_product.where("is_current").select("product_id", "product_key")
    return rows.join(current, "product_id", "left")


def _with_seller_key(rows: DataFrame, dim_seller: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(dim_seller.select("seller_id", "seller_key")), "seller_id", "left")


def keyed_items(items: DataFrame, dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Order lines with the keys of their product's current version and their seller.

    A key stands in place of the id, which stays only where there is no key, so lines move to
    their order without the ids. ``with_member_ids`` gives the ids back.
    """
    keyed = _with_seller_key(_with_product_key(items, dim_product), dim_seller)
    return keyed.withColumns({f"{m}_id": F.when(F.col(f"{m}_key").isNull(), F.col(f"{m}_id")) for m in ("product", "seller")})


def with_member_ids(lines: DataFrame, dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Lines from ``keyed_items`` with the ids of their products and sellers."""
    products = dim_product.where("is_current").select("product_key", F.col("product_id").alias("_product_id"))
    sellers = F.broadcast(dim_seller.select("seller_key", F.col("seller_id").alias("_seller_id")))
    named = lines.join(products, "product_key", "left").join(sellers, "seller_key", "left")
    ids = {f"{m}_id": F.coalesce(f"{m}_id", f"_{m}_id") for m in ("product", "seller")}
    return named.withColumns(ids).select(*lines.columns)


def current_keys(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Customer and product keys of the versions current now (NULL when none).

    Lines that have such a key column already keep it.
    """
    if "customer_key" not in lines.columns:
        lines = _with_customer_key(lines, dim_customer)
    return lines if "product_key" in lines.columns else _with_product_key(lines, dim_product)


def static_keys(lines: DataFrame, dim_seller: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Seller and payment-type keys (NULL when unknown).

    Both dimensions have a row per member and are broadcast, so lines stay where they are.
    Lines that have seller keys already keep them.
    """
    if "seller_key" not in lines.columns:
        lines = _with_seller_key(lines, dim_seller)
    ptype = F.broadcast(dim_payment_type.select("payment_type", "payment_type_key"))
    return lines.join(ptype, "payment_type", "left")


def quarantine_reason() -> Column:
    """Names of the failed load rules, in rule order, joined by ','; '' when none failed."""
    return F.concat_ws(
        ",",
        F.when(F.col("seller_key").isNull(), F.lit("unknown_seller")),
        F.when(F.col("order_purchase_date_key").isNull(), F.lit("purchase_date_outside_calendar")),
        F.when(F.col("price").isNull(), F.lit("price_missing")),
    )


def classify_lines(resolved: DataFrame) -> DataFrame:
    """Add ``outcome`` ('loaded', 'dropped', 'quarantined') and ``reason``.

    A line without a current customer or product version is dropped; a resolved
    line with an unknown seller, an out-of-calendar purchase date or no price is
    quarantined. A line that is both counts as dropped.
    """
    reason = quarantine_reason()
    dropped = F.col("customer_key").isNull() | F.col("product_key").isNull()
    return resolved.withColumn("reason", reason).withColumn(
        "outcome",
        F.when(dropped, F.lit("dropped")).when(F.col("reason") != "", F.lit("quarantined")).otherwise(F.lit("loaded")),
    )


def resolve_extract(
    extract: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    dim_payment_type: DataFrame,
) -> DataFrame:
    """Extract lines with every dimension key and their load outcome."""
    x = current_keys(extract, dim_customer, dim_product)
    x = static_keys(x, dim_seller, dim_payment_type)
    x = role_date_keys(x, dim_date)
    return classify_lines(x)


def fact_rows(loaded: DataFrame, batch_id: str, loaded_at: dt.datetime, start_key: int = 0) -> DataFrame:
    """Fact rows in declared column order with order keys after ``start_key``."""
    stamped = loaded.select(
        *LINE_KEY,
        "customer_key",
        "product_key",
        "seller_key",
        "order_purchase_date_key",
        "order_delivered_date_key",
        "payment_type_key",
        "price",
        "freight_value",
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
        "payment_installments",
        "review_score",
        "delivery_days",
        "order_status",
        F.lit(loaded_at).cast("timestamp_ntz").alias("etl_loaded_at"),
        F.lit(batch_id).alias("etl_batch_id"),
    )
    keyed = assign_keys(stamped, LINE_KEY, "order_key", start_key, "long")
    return conform_to("fact_orders", keyed)


def refresh_lines(
    fact: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    dim_date: DataFrame,
    dim_payment_type: DataFrame,
) -> DataFrame:
    """Fact lines with what their order's status, delivery, payments and reviews say now.

    Every line stays, with the keys, prices and load columns it has. ``changed`` tells
    whether any value differs from the given one. A line whose order is in no feed
    keeps its values.
    """
    now = role_date_keys(order_outcomes(orders, payments, reviews), dim_date)
    now = now.join(dim_payment_type.select("payment_type", "payment_type_key"), "payment_type", "left")
    current = [F.col(c).cast(fact.schema[c].dataType).alias(c) for c in ORDER_COLUMNS]
    x = fact.join(now.select("order_id", F.struct(*current).alias("_now")), "order_id", "left")
    differs = [~F.col(c).eqNullSafe(F.col(f"_now.{c}")) for c in ORDER_COLUMNS]
    x = x.withColumn("changed", F.col("_now").isNotNull() & reduce(or_, differs))
    kept = {c: F.when(F.col("changed"), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in ORDER_COLUMNS}
    return x.select(*[kept.get(c, F.col(c)).alias(c) for c in fact.columns], "changed")


def quarantine_rows(classified: DataFrame, batch_id: str) -> DataFrame:
    """Quarantined lines with the failed rules (written beside the fact)."""
    return classified.where(F.col("outcome") == "quarantined").select(
        *LINE_KEY, "seller_id", "purchase_date", "reason", F.lit(batch_id).alias("etl_batch_id")
    )


def with_cancel_date(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact lines with the day on which their order was first filed as exactly 'canceled'.

    ``cancel_date`` is NULL for orders never filed so; a later status takes nothing back.
    """
    canceled = orders.where(F.col("order_status") == "canceled").groupBy("order_id").agg(F.min("file_date").alias("cancel_date"))
    return fact.join(canceled, "order_id", "left")


def fact_returns(
    fact: DataFrame,
    loaded_at: dt.datetime | Column,
    existing: DataFrame | None = None,
    dim_date: DataFrame | None = None,
    cancel_date: str | None = None,
) -> DataFrame:
    """One returns row per cancelled fact line.

    With ``cancel_date``, a date column of ``fact``, these are the lines that have such a
    date, and ``cancel_date_key`` is its key in the calendar (NULL outside it). Without,
    they are the lines whose order status is exactly 'canceled', and the key is NULL. The
    return key is the fact line's own ``order_key``, so a rerun recognises lines already
    in ``existing`` and appends none of them twice.
    """
    if cancel_date is None:
        canceled = fact.where(F.col("order_status") == "canceled").withColumn("cancel_date_key", F.lit(None).cast("int"))
    else:
        calendar = dim_date.select(F.col("full_date").alias(cancel_date), F.col("date_key").alias("cancel_date_key"))
        canceled = fact.where(F.col(cancel_date).isNotNull()).join(F.broadcast(calendar), cancel_date, "left")
    if existing is not None:
        canceled = canceled.join(existing.select(F.col("return_key").alias("order_key")), "order_key", "left_anti")
    at = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    rows = canceled.select(
        F.col("order_key").alias("return_key"),
        "order_id",
        "customer_key",
        "product_key",
        "cancel_date_key",
        F.col("price").alias("original_price"),
        "review_score",
        F.lit("customer_request").alias("cancellation_reason"),
        at.cast("timestamp_ntz").alias("etl_loaded_at"),
    )
    return conform_to("fact_returns", rows)
