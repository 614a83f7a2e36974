"""Jobs exposing the load's building blocks and checks on the raw feeds.

Each takes a Spark session and the folder of raw extract Parquet files and
returns a DataFrame. Jobs that need the loaded warehouse share the full build of
``starweave.jobs.common``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.columns import row_hash as hash_columns
from starweave.jobs.common import FULL_BATCH_ID, FULL_LOADED_AT, dimension, feeds, fresh_warehouse, full_warehouse
from starweave.operators import approx, quality
from starweave.operators.calendar import build_dim_date as calendar_frame
from starweave.operators.dimensions import build_dim_customer as customer_dimension
from starweave.operators.dimensions import translate_categories
from starweave.operators.facts import (
    LINE_KEY,
    current_keys,
    fact_extract as extract_lines,
    latest_lines,
    latest_orders,
    resolve_extract,
    role_date_keys as date_keys,
)
from starweave.operators.history import keys_of_purchase_date
from starweave.operators.keys import assign_keys
from starweave.operators.reduce import earliest_per_key
from starweave.operators.rollups import geo_centroid as centroids
from starweave.operators.rollups import payment_rollup as pay_rollup
from starweave.operators.rollups import review_rollup as rev_rollup
from starweave.operators.scd2 import as_of
from starweave.plans.gate import REFUSED_SCHEMA, REFUSED_TABLE
from starweave.plans.load import QUARANTINE_TABLE, checked_load
from starweave.plans.load import warehouse_load as run_full_load
from starweave.plans.refresh import load_geography
from starweave.plans.storage import materialize, new_run_dir
from starweave.sources.staging import csv_roundtrip, stage_extracts
from starweave.specs import RAW_TABLES, WAREHOUSE_SPECS


def _extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    f = feeds(spark, raw_dir)
    return extract_lines(f["shop_orders"], f["order_items"], f["order_payments"], f["order_reviews"])


# --- the load and its tables --------------------------------------------------------


def warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full build into a new warehouse; returns its six audit rows."""
    wh = fresh_warehouse(spark)
    return run_full_load(feeds(spark, raw_dir), wh, FULL_BATCH_ID, FULL_LOADED_AT)


def checked_warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full build that refuses rows breaking a constraint of their table; returns every broken rule."""
    wh = fresh_warehouse(spark, "checked")
    checked_load(feeds(spark, raw_dir), wh, FULL_BATCH_ID, FULL_LOADED_AT)
    return wh.read(REFUSED_TABLE, T.StructType.fromDDL(REFUSED_SCHEMA))


def build_dim_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The payment-type dimension of the full load."""
    return dimension(spark, raw_dir, "dim_payment_type")


def build_dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seller dimension of the full load."""
    return dimension(spark, raw_dir, "dim_seller")


def build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The Type 2 customer dimension of the full load."""
    return dimension(spark, raw_dir, "dim_customer")


def build_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The Type 2 product dimension of the full load."""
    return dimension(spark, raw_dir, "dim_product")


def build_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order-line fact of the full load."""
    return full_warehouse(spark, raw_dir).read("fact_orders")


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar of the full load."""
    return calendar_frame(spark)


def build_dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zip prefixes with their usual city and state and their centre, written and audited."""
    return load_geography(feeds(spark, raw_dir), fresh_warehouse(spark, "geography"), FULL_BATCH_ID, FULL_LOADED_AT)


def fact_version_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact of the full load rewritten with the member versions of each purchase date."""
    wh = full_warehouse(spark, raw_dir)
    days, customers, products = (wh.read(t) for t in ("dim_date", "dim_customer", "dim_product"))
    repaired = keys_of_purchase_date(wh.read("fact_orders"), days, customers, products)
    fact, _ = fresh_warehouse(spark, "backfill").write_snapshot("fact_orders", repaired)
    days = F.broadcast(days.select(F.col("date_key").alias("order_purchase_date_key"), "full_date"))
    customers = customers.select("customer_key", F.col("effective_date").alias("customer_effective_date"), "customer_state")
    products = products.select("product_key", F.col("effective_date").alias("product_effective_date"), "product_category")
    lines = fact.join(days, "order_purchase_date_key").join(customers, "customer_key").join(products, "product_key")
    return lines.select(
        *LINE_KEY,
        F.col("full_date").alias("purchase_date"),
        *customers.columns,
        *products.columns,
        "price",
    )


def fact_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines the full load kept out of the fact, with the failed rules."""
    q = full_warehouse(spark, raw_dir).read(QUARANTINE_TABLE)
    return q.select(*LINE_KEY, "seller_id", "purchase_date", "reason")


def _classified(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = full_warehouse(spark, raw_dir)
    return resolve_extract(
        _extract(spark, raw_dir),
        wh.read("dim_date"),
        wh.read("dim_customer"),
        wh.read("dim_product"),
        wh.read("dim_seller"),
        wh.read("dim_payment_type"),
    )


def drop_unresolved_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines dropped because their customer or product has no current version."""
    customers, products = (dimension(spark, raw_dir, t) for t in ("dim_customer", "dim_product"))
    keyed = current_keys(_extract(spark, raw_dir), customers, products)
    miss_c, miss_p = F.col("customer_key").isNull(), F.col("product_key").isNull()
    return keyed.where(miss_c | miss_p).select(
        *LINE_KEY,
        "customer_id",
        "product_id",
        F.when(miss_c & miss_p, "both").when(miss_c, "customer").otherwise("product").alias("missing"),
    )


def load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Extracted lines and revenue against loaded, dropped and quarantined ones."""
    c = _classified(spark, raw_dir)

    def n(outcome):
        return F.count_if(F.col("outcome") == outcome).cast("long")

    def rev(outcome):
        return F.sum(F.when(F.col("outcome") == outcome, F.col("price"))).cast("decimal(20,2)")

    return c.agg(
        F.count(F.lit(1)).alias("extracted_lines"),
        n("loaded").alias("loaded_lines"),
        n("dropped").alias("dropped_lines"),
        n("quarantined").alias("quarantined_lines"),
        F.sum("price").cast("decimal(20,2)").alias("extracted_revenue"),
        rev("loaded").alias("loaded_revenue"),
        rev("dropped").alias("dropped_revenue"),
        rev("quarantined").alias("quarantined_revenue"),
    )


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULLs in required columns of the six tables, the fact taken before its quarantine."""
    wh = full_warehouse(spark, raw_dir)
    candidate = _classified(spark, raw_dir).where(F.col("outcome") != "dropped")
    fact = candidate.select(
        (F.monotonically_increasing_id() + 1).alias("order_key"),
        *[c.name for c in WAREHOUSE_SPECS["fact_orders"] if c.name in candidate.columns and c.name != "order_key"],
        F.lit(FULL_LOADED_AT).cast("timestamp_ntz").alias("etl_loaded_at"),
    )
    tables = {t: wh.read(t) for t in ("dim_date", "dim_payment_type", "dim_seller", "dim_customer", "dim_product")}
    tables["fact_orders"] = fact
    return quality.check_not_null(tables)


def current_key_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each line's current customer and product keys."""
    customers, products = (dimension(spark, raw_dir, t) for t in ("dim_customer", "dim_product"))
    keyed = current_keys(_extract(spark, raw_dir), customers, products)
    return keyed.select(
        *LINE_KEY,
        "customer_key",
        "product_key",
        F.col("customer_key").isNotNull().alias("customer_resolved"),
        F.col("product_key").isNotNull().alias("product_resolved"),
    )


def role_date_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each line's purchase and delivery date keys from the one calendar."""
    return date_keys(_extract(spark, raw_dir), build_dim_date_frame(spark)).select(
        *LINE_KEY, "order_purchase_date_key", "order_delivered_date_key"
    )


def build_dim_date_frame(spark: SparkSession) -> DataFrame:
    return calendar_frame(spark)


# --- extract pieces ----------------------------------------------------------------


def fact_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order line with dates, lateness, payment and review."""
    return _extract(spark, raw_dir)


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: total value, most instalments, greatest type, payment count."""
    return pay_rollup(feeds(spark, raw_dir)["order_payments"])


def review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: rounded mean review score and review count."""
    return rev_rollup(feeds(spark, raw_dir)["order_reviews"])


def geo_centroid(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean coordinates per zip prefix."""
    return centroids(feeds(spark, raw_dir)["geolocation"])


def customer_centroid_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct customer rows with the centroid of their zip prefix."""
    f = feeds(spark, raw_dir)
    rows = f["shop_customers"].select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    ).distinct()
    cents = centroids(f["geolocation"]).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng"
    )
    return rows.join(cents, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix", "lat", "lng"
    )


def category_translation_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each product row's category in English where a translation exists."""
    f = feeds(spark, raw_dir)
    return translate_categories(f["products"], f["category_translation"]).select(
        "product_id", "file_date", "product_category", "translated"
    )


def row_hash(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change digest of each distinct (customer_id, file_date) row."""
    c = feeds(spark, raw_dir)["shop_customers"]
    rows = c.select("customer_id", "file_date", "customer_city", "customer_state", "customer_zip_code_prefix").distinct()
    return rows.select(
        "customer_id",
        "file_date",
        hash_columns("customer_city", "customer_state", "customer_zip_code_prefix").alias("row_hash"),
    )


# Sellers first filed before this day count as the existing members.
SURROGATE_SPLIT_DAY = dt.date(2018, 1, 1)


def surrogate_keys(spark: SparkSession, raw_dir: str, split: dt.date = SURROGATE_SPLIT_DAY) -> DataFrame:
    """Existing sellers keep keys 1..n; new ones get n+1.. in seller_id order."""
    firsts = earliest_per_key(feeds(spark, raw_dir)["sellers"].select("seller_id", "file_date"), ["seller_id"])
    old = assign_keys(firsts.where(F.col("file_date") < F.lit(split)).select("seller_id"), ["seller_id"], "seller_key", 0, "long")
    n = old.count()
    new = assign_keys(firsts.where(F.col("file_date") >= F.lit(split)).select("seller_id"), ["seller_id"], "seller_key", n, "long")
    return old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def _last_customer_day(spark: SparkSession, raw_dir: str) -> dt.date:
    return feeds(spark, raw_dir)["shop_customers"].agg(F.max("file_date")).first()[0]


def scd2_merge_day(spark: SparkSession, raw_dir: str, day: dt.date | None = None) -> DataFrame:
    """Merge one day's customer rows (the latest extract day by default) into the
    dimension built from the rows filed before it; returns the whole dimension."""
    f = feeds(spark, raw_dir)
    day = day or _last_customer_day(spark, raw_dir)
    c, g = f["shop_customers"], f["geolocation"]
    wh = fresh_warehouse(spark, "scd2")
    before = customer_dimension(c.where(F.col("file_date") < F.lit(day)), g).dimension
    before, _ = wh.write_snapshot("dim_customer", before, sort_by=["customer_id"])
    merged = customer_dimension(c.where(F.col("file_date") == F.lit(day)), g, before).dimension
    after, _ = wh.write_snapshot("dim_customer", merged, sort_by=["customer_id"])
    return after


def probe_unchanged(spark: SparkSession, raw_dir: str, day: dt.date | None = None) -> DataFrame:
    """Split one day's customer rows into unchanged, changed and new against the
    versions built from earlier days (the latest extract day by default)."""
    f = feeds(spark, raw_dir)
    day = day or _last_customer_day(spark, raw_dir)
    c, g = f["shop_customers"], f["geolocation"]
    current = customer_dimension(c.where(F.col("file_date") < F.lit(day)), g).dimension.where("is_current")
    batch = c.where(F.col("file_date") == F.lit(day)).select(
        "customer_id",
        hash_columns("customer_city", "customer_state", "customer_zip_code_prefix").alias("row_hash"),
    ).distinct()
    j = batch.join(current.select("customer_id", F.col("row_hash").alias("_cur")), "customer_id", "left")
    return j.select(
        "customer_id",
        "row_hash",
        F.when(F.col("_cur").isNull(), "new").when(F.col("_cur") == F.col("row_hash"), "unchanged").otherwise("changed").alias("outcome"),
    )


AS_OF_DAY = dt.date(2018, 1, 1)


def customer_as_of(spark: SparkSession, raw_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Customer attributes as valid on ``day``."""
    dim = dimension(spark, raw_dir, "dim_customer")
    return as_of(dim, day).select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code", "latitude", "longitude", "effective_date"
    )


def order_status_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's latest extracted row (the current-orders table)."""
    return materialize(latest_orders(feeds(spark, raw_dir)["shop_orders"]), "current-orders")


# --- checks and profiles ------------------------------------------------------------


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Natural keys carrying more than one distinct row."""
    return quality.check_unique(feeds(spark, raw_dir))


def check_foreign_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References in the feeds with no row in the table they point to."""
    return quality.check_foreign_key(feeds(spark, raw_dir))


def check_domain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw text too long for the warehouse column it feeds."""
    return quality.check_domain(feeds(spark, raw_dir))


def scd2_invariants_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 2 invariant violations of both versioned dimensions."""
    return quality.scd2_invariants(dimension(spark, raw_dir, "dim_customer"), "customer_id", "customer_key", "dim_customer").unionByName(
        quality.scd2_invariants(dimension(spark, raw_dir, "dim_product"), "product_id", "product_key", "dim_product")
    )


def raw_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw column."""
    return quality.profile_columns(feeds(spark, raw_dir))


def dedupe_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows in and rows left after removing exact repeats, per raw table.

    A deduplicated copy of each table is written; the counts are read from the
    written copy (file footers).
    """
    f = feeds(spark, raw_dir)
    wh = fresh_warehouse(spark, "dedupe")
    rows = []
    for name in RAW_TABLES:
        total = f[name].count()
        _, m = wh.write_snapshot(name, f[name].distinct(), metrics={"n": F.count(F.lit(1))})
        rows.append((name, int(total), int(m["n"])))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_distinct bigint")


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per table by days between the event and the file that brought it."""
    f = feeds(spark, raw_dir)
    return quality.extract_delay(f["shop_orders"], f["order_reviews"])


def late_arriving_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose customer reached the customer feed after the order's first extract."""
    f = feeds(spark, raw_dir)
    return quality.late_arriving_customers(f["shop_orders"], f["shop_customers"])


def payment_line_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight."""
    f = feeds(spark, raw_dir)
    lines = latest_lines(f["order_items"]).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast("decimal(20,2)").alias("line_value"),
        F.count(F.lit(1)).alias("lines"),
    )
    pays = pay_rollup(f["order_payments"]).select("order_id", "payment_value")
    j = lines.join(pays, "order_id", "full")
    diff = (F.col("payment_value") - F.col("line_value")).cast("decimal(21,2)")
    out = j.select(
        "order_id",
        "line_value",
        "payment_value",
        diff.alias("difference"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )
    return out.where(
        F.col("line_value").isNull() | F.col("payment_value").isNull() | (F.col("line_value") != F.col("payment_value"))
    )


# --- approximate aggregates ---------------------------------------------------------


def approx_distinct_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per purchase month."""
    return approx.distinct_customers_monthly(feeds(spark, raw_dir)["shop_orders"])


def approx_lateness_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate lateness quantiles per purchase month."""
    return approx.lateness_quantiles(feeds(spark, raw_dir)["shop_orders"])


def approx_top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers holding at least 1% of distinct order lines."""
    return approx.top_sellers(feeds(spark, raw_dir)["order_items"])


def approx_distinct_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct products sold per category."""
    f = feeds(spark, raw_dir)
    return approx.distinct_products_by_category(f["order_items"], f["products"])



# --- staging and CSV ----------------------------------------------------------------


def stage_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the nine raw tables with lineage into a new staging area."""
    staging = fresh_warehouse(spark, "staging")
    return stage_extracts(spark, raw_dir, staging, FULL_BATCH_ID, FULL_LOADED_AT)


def csv_stage_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write each raw table as a header CSV and read it back with the declared schema."""
    return csv_roundtrip(spark, raw_dir, new_run_dir(spark, "csv"))
