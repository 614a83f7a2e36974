"""Dimension builders: payment types, sellers, customers (Type 2), products (Type 2).

Every builder takes the dimension as it stands (``None`` for an empty one) and a
batch of feed rows, and returns the new dimension plus the counts its audit row
needs. A full build is a merge into an empty dimension of the whole feed, each
extract day a change batch; an incremental load passes one day's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.keys import new_member_keys
from starweave.operators.reduce import earliest_per_key
from starweave.operators.scd2 import Scd2Result, scd2_merge
from starweave.specs import COORD, WAREHOUSE_SPECS


def conform_to(table: str, df: DataFrame, *extra: str) -> DataFrame:
    """Columns of a warehouse table in declared order and type (plus ``extra`` as they are)."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in WAREHOUSE_SPECS[table]], *extra)


def spec_columns(table: str) -> list[str]:
    return [c.name for c in WAREHOUSE_SPECS[table]]


@dataclass
class DimBuild:
    """``dimension`` in declared columns plus ``is_new`` (added by this load)."""

    dimension: DataFrame


def _with_absent_members(built: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """The built dimension plus the existing members that the batch does not hold."""
    if existing is None:
        return built
    absent = existing.join(built.select(key), key, "left_anti").withColumn("is_new", F.lit(False))
    return built.unionByName(absent.select(*built.columns))


# payment types ---------------------------------------------------------------


def build_dim_payment_type(payments: DataFrame, existing: DataFrame | None = None) -> DimBuild:
    """Distinct non-NULL payment types as exact text; known types keep their keys."""
    types = payments.where(F.col("payment_type").isNotNull()).select("payment_type").distinct()
    keyed = new_member_keys(types, existing, ["payment_type"], "payment_type_key")
    return DimBuild(_with_absent_members(conform_to("dim_payment_type", keyed, "is_new"), existing, "payment_type"))


# sellers -----------------------------------------------------------------------


def seller_members(sellers: DataFrame) -> DataFrame:
    """One row per seller id with the attributes of its earliest filed row."""
    first = earliest_per_key(
        sellers.select("seller_id", "file_date", "seller_city", "seller_state", "seller_zip_code_prefix"),
        ["seller_id"],
    )
    return first.select(
        "seller_id",
        "file_date",
        "seller_city",
        "seller_state",
        F.col("seller_zip_code_prefix").alias("seller_zip_code"),
    )


def build_dim_seller(sellers: DataFrame, existing: DataFrame | None = None) -> DimBuild:
    """Seller dimension without history: a seller keeps its first attributes.

    New sellers are numbered in (first file day, seller_id) order, which is the
    order a day-by-day load would give them.
    """
    members = seller_members(sellers)
    keyed = new_member_keys(members, existing, ["seller_id"], "seller_key", order_by=["file_date", "seller_id"])
    return DimBuild(_with_absent_members(conform_to("dim_seller", keyed, "is_new"), existing, "seller_id"))


# customers ----------------------------------------------------------------------

CUSTOMER_TRACKED = ("customer_city", "customer_state", "customer_zip_code")
CUSTOMER_CARRIED = ("latitude", "longitude")


def customer_rows_with_centroid(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distinct customer rows with the centroid of their zip prefix (exact text match).

    Coordinates are the mean of the points (double precision, as the points are
    stored) rounded half up to 6 places; a zip with no points gives NULL. A mean
    that falls within a rounding error of a half may round either way depending
    on the order partial sums are combined.

    Rows move once, to the partition of their customer, where versions are compared
    later. Centroids are broadcast: there is one for each five-digit prefix at most.
    """
    rows = customers.select(
        "customer_id",
        "file_date",
        "customer_city",
        "customer_state",
        F.col("customer_zip_code_prefix").alias("customer_zip_code"),
    ).repartition("customer_id").distinct()
    cents = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("customer_zip_code")).agg(
        F.round(F.avg("geolocation_lat"), 6).cast(COORD).alias("latitude"),
        F.round(F.avg("geolocation_lng"), 6).cast(COORD).alias("longitude"),
    )
    return rows.join(F.broadcast(cents), "customer_zip_code", "left")


def build_dim_customer(customers: DataFrame, geolocation: DataFrame, existing: DataFrame | None = None) -> Scd2Result:
    """Type 2 customer dimension tracking city, state and zip; coordinates carried."""
    batch = customer_rows_with_centroid(customers, geolocation)
    res = scd2_merge(existing, batch, "customer_id", "customer_key", CUSTOMER_TRACKED, CUSTOMER_CARRIED)
    return Scd2Result(conform_to("dim_customer", res.dimension), res.outcomes, res.batch_rows)


# products -------------------------------------------------------------------------

PRODUCT_TRACKED = ("product_category", "product_weight_g", "product_length_cm")
PRODUCT_CARRIED = ("product_height_cm", "product_width_cm")


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category`` (English where a translation matches exactly) and ``translated``.

    The translation table is a fixed lookup (one row per category name), so it
    is broadcast; products keep their row count.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_from"),
        F.col("product_category_name_english").alias("_to"),
    )
    joined = products.join(F.broadcast(lookup), products["product_category_name"] == F.col("_from"), "left")
    return joined.select(
        *products.columns,
        F.coalesce(F.col("_to"), F.col("product_category_name")).alias("product_category"),
        F.col("_from").isNotNull().alias("translated"),
    )


def build_dim_product(products: DataFrame, translation: DataFrame, existing: DataFrame | None = None) -> Scd2Result:
    """Type 2 product dimension tracking category, weight and length.

    Height and width are carried from the row that opened a version, so changes
    to them alone are not recorded. Name length, description length and photo
    count are never filled.
    """
    rows = translate_categories(
        products.select(
            "product_id",
            "file_date",
            "product_category_name",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ).repartition("product_id"),
        translation,
    ).drop("product_category_name", "translated")
    res = scd2_merge(existing, rows, "product_id", "product_key", PRODUCT_TRACKED, PRODUCT_CARRIED)
    dim = res.dimension.select(
        "*",
        F.lit(None).cast("smallint").alias("product_name_length"),
        F.lit(None).cast("int").alias("product_description_len"),
        F.lit(None).cast("smallint").alias("product_photos_qty"),
    )
    return Scd2Result(conform_to("dim_product", dim), res.outcomes, res.batch_rows)
