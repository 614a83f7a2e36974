"""Integrity checks and feed profiles.

Parquet tables enforce neither keys nor NOT NULL, so the warehouse's constraints
are queries that return violations and run before a write. Each check is a
grouped aggregation or an anti join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.specs import OPEN_END, RAW_LENGTH_LIMITS, WAREHOUSE_SPECS


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding NULLs.

    One aggregation pass per table counts the NULLs of all its required columns.
    """
    frames = []
    for name, df in tables.items():
        required = [c.name for c in WAREHOUSE_SPECS[name] if c.required and c.name in df.columns]
        if not required:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in required])
            ).alias("s")
        ).select(F.lit(name).alias("table_name"), "s.column_name", "s.null_rows")
        frames.append(stacked)
    return _union_all(frames).where(F.col("null_rows") > 0)


# Natural keys that must carry one distinct row each, with the columns compared.
UNIQUE_KEYS = {
    "sellers": (["seller_id"], ["seller_zip_code_prefix", "seller_city", "seller_state"]),
    "category_translation": (["product_category_name"], ["product_category_name_english"]),
    "order_items": (
        ["order_id", "order_item_id"],
        ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    ),
    "order_payments": (
        ["order_id", "payment_sequential"],
        ["payment_type", "payment_installments", "payment_value"],
    ),
}


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, distinct_rows) for keys with two or more distinct rows.

    Exact repeats and file dates are collapsed first (a map-side combined
    ``distinct``), then rows are counted per key.
    """
    frames = []
    for name, (key, others) in UNIQUE_KEYS.items():
        if name not in tables:
            continue
        rows = tables[name].select(*key, *others).distinct()
        g = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")).where(F.col("distinct_rows") > 1)
        frames.append(
            g.select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                "distinct_rows",
            )
        )
    return _union_all(frames)


# References in the feeds: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)


def check_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, missing_value, rows) for references with no parent row.

    Child values are counted per value first (partial aggregation absorbs hot
    values), then anti-joined with the parent's distinct keys.
    """
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        refs = (
            tables[child]
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("missing_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        keys = tables[parent].select(F.col(pcol).alias("missing_value")).distinct()
        missing = refs.join(keys, "missing_value", "left_anti")
        frames.append(
            missing.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "missing_value", "rows")
        )
    return _union_all(frames)


def check_domain(tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]] = RAW_LENGTH_LIMITS) -> DataFrame:
    """(table_name, column_name, value, rows) for text longer than its column allows.

    Length is in characters as given: no trimming or Unicode normalisation.
    """
    frames = []
    for table, cols in limits.items():
        if table not in tables:
            continue
        df = tables[table]
        for c, n in cols.items():
            bad = df.where(F.length(F.col(c)) > n).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            frames.append(bad.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"))
    return _union_all(frames)


def scd2_invariants(dim: DataFrame, natural_key: str, surrogate: str, name: str) -> DataFrame:
    """Violations of the Type 2 invariants of one dimension, one row per invariant.

    ``one_current``: keys without exactly one current version. ``open_end``:
    current versions not ending 9999-12-31. ``contiguous``: closed versions not
    ending the day before the next one starts. ``no_overlap``: pairs of versions
    of a key sharing a day, counted without forming the pairs: sorted by start,
    each version overlaps the earlier versions that have not ended before it
    starts. Versions closed before they start are valid on no day.
    """
    per_key = dim.groupBy(natural_key).agg(F.count_if(F.col("is_current")).alias("_cur"))
    one_current = per_key.agg(F.count_if(F.col("_cur") != 1).alias("v"))
    open_end = dim.agg(F.count_if(F.col("is_current") & (F.col("expiry_date") != F.lit(OPEN_END))).alias("v"))

    order = Window.partitionBy(natural_key).orderBy("effective_date", surrogate)
    nxt = dim.select("*", F.lead("effective_date").over(order).alias("_next"))
    contiguous = nxt.agg(
        F.count_if(
            ~F.col("is_current") & (F.col("_next").isNull() | (F.col("expiry_date") != F.date_sub("_next", 1)))
        ).alias("v")
    )

    valid = dim.where(F.col("expiry_date") >= F.col("effective_date")).select(
        natural_key, surrogate, "effective_date", "expiry_date"
    )
    starts = valid.select(
        natural_key,
        F.col("effective_date").alias("_at"),
        F.lit(1).alias("_kind"),
        F.col(surrogate).alias("_tie"),
    )
    ends = valid.select(natural_key, F.date_add("expiry_date", 1).alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast(dim.schema[surrogate].dataType).alias("_tie"))
    events = starts.unionByName(ends)
    run = Window.partitionBy(natural_key).orderBy("_at", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    open_before = events.select(
        "_kind",
        (
            F.coalesce(F.sum(F.when(F.col("_kind") == 1, 1).otherwise(0)).over(run), F.lit(0))
            - F.coalesce(F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(run), F.lit(0))
        ).alias("_open"),
    )
    no_overlap = open_before.where(F.col("_kind") == 1).agg(F.coalesce(F.sum("_open"), F.lit(0)).alias("v"))

    parts = [("one_current", one_current), ("open_end", open_end), ("contiguous", contiguous), ("no_overlap", no_overlap)]
    return _union_all(
        [
            p.select(F.lit(name).alias("dimension"), F.lit(inv).alias("invariant"), F.col("v").cast("long").alias("violations"))
            for inv, p in parts
        ]
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, null_rows, distinct_values) for every column.

    One aggregation per table; exact distinct counts of non-NULL values.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        row = df.agg(*aggs)
        stacked = row.select(
            F.col("_rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"_n{i}").alias("null_rows"),
                            F.col(f"_d{i}").alias("distinct_values"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("s"),
        )
        frames.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                "s.column_name",
                F.col("_rows").alias("rows"),
                F.col("s.null_rows").cast("long").alias("null_rows"),
                F.col("s.distinct_values").cast("long").alias("distinct_values"),
            )
        )
    return _union_all(frames)


def extract_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows per (table, days between the business event and the file that brought it)."""
    o = orders.select(
        F.lit("shop_orders").alias("table_name"),
        F.datediff("file_date", F.to_date("order_purchase_timestamp")).alias("days_late"),
    )
    r = reviews.select(
        F.lit("order_reviews").alias("table_name"),
        F.datediff("file_date", F.to_date("review_creation_date")).alias("days_late"),
    )
    return o.unionByName(r).groupBy("table_name", "days_late").agg(F.count(F.lit(1)).alias("rows"))


def late_arriving_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer first reaches the customer feed after the order's first extract."""
    first_order = orders.groupBy("order_id").agg(
        F.min(F.struct("file_date", "customer_id")).alias("_f")
    ).select("order_id", F.col("_f.customer_id").alias("customer_id"), F.col("_f.file_date").alias("order_first"))
    first_customer = customers.groupBy("customer_id").agg(F.min("file_date").alias("customer_first"))
    j = first_order.join(first_customer, "customer_id").where(F.col("customer_first") > F.col("order_first"))
    return j.select(
        "order_id",
        "customer_id",
        "order_first",
        "customer_first",
        F.datediff("customer_first", "order_first").alias("days_waiting"),
    )
