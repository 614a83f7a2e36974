"""Declared schemas of the raw extract feeds and of the warehouse tables.

Raw feeds are read with these schemas instead of inferring types, so zip prefixes
stay text (leading zeros kept) and money stays decimal. Warehouse specs carry the
column type, whether it is required, its default and, for text, its length limit;
the conform and check operators are driven by them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SIZE = T.DecimalType(8, 2)
COORD = T.DecimalType(9, 6)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
        ("file_date", T.DateType()),
    ),
    "order_items": _struct(
        ("order_id", T.StringType()),
        ("order_item_id", T.ShortType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
        ("file_date", T.DateType()),
    ),
    "order_payments": _struct(
        ("order_id", T.StringType()),
        ("payment_sequential", T.ShortType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.ShortType()),
        ("payment_value", MONEY),
        ("file_date", T.DateType()),
    ),
    "order_reviews": _struct(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.ShortType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
        ("file_date", T.DateType()),
    ),
    "shop_customers": _struct(
        ("customer_id", T.StringType()),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
        ("file_date", T.DateType()),
    ),
    "products": _struct(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_length", T.ShortType()),
        ("product_description_length", T.IntegerType()),
        ("product_photos_qty", T.ShortType()),
        ("product_weight_g", MONEY),
        ("product_length_cm", SIZE),
        ("product_height_cm", SIZE),
        ("product_width_cm", SIZE),
        ("file_date", T.DateType()),
    ),
    "sellers": _struct(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
        ("file_date", T.DateType()),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", T.StringType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
    "category_translation": _struct(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Feeds that arrive as daily files and carry file_date; the other two are read whole.
GROWING_TABLES: tuple[str, ...] = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "products",
    "sellers",
)

# Calendar bounds of the warehouse and the open end of a Type 2 version.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)
OPEN_END = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    default: Any = None
    max_len: int | None = None


def _c(name, dtype, required=False, default=None, max_len=None) -> Column:
    return Column(name, dtype, required, default, max_len)


VERSION_COLUMNS: tuple[Column, ...] = (
    _c("effective_date", T.DateType(), True, "load_date"),
    _c("expiry_date", T.DateType(), True, OPEN_END),
    _c("is_current", T.BooleanType(), True, True),
    _c("row_hash", T.StringType(), max_len=64),
)

# Warehouse tables. A default of "load_date" / "load_time" means the load's own date or time.
WAREHOUSE_SPECS: dict[str, tuple[Column, ...]] = {
    "dim_date": (
        _c("date_key", T.IntegerType(), True),
        _c("full_date", T.DateType(), True),
        _c("day_of_week", T.ShortType()),
        _c("day_name", T.StringType(), max_len=10),
        _c("day_of_month", T.ShortType()),
        _c("day_of_year", T.ShortType()),
        _c("week_of_year", T.ShortType()),
        _c("month_num", T.ShortType()),
        _c("month_name", T.StringType(), max_len=10),
        _c("quarter", T.ShortType()),
        _c("year", T.ShortType()),
        _c("is_weekend", T.BooleanType()),
        _c("is_holiday", T.BooleanType(), default=False),
    ),
    "dim_customer": (
        _c("customer_key", T.IntegerType(), True),
        _c("customer_id", T.StringType(), True, max_len=50),
        _c("customer_city", T.StringType(), max_len=100),
        _c("customer_state", T.StringType(), max_len=2),
        _c("customer_zip_code", T.StringType(), max_len=10),
        _c("latitude", COORD),
        _c("longitude", COORD),
        *VERSION_COLUMNS,
    ),
    "dim_product": (
        _c("product_key", T.IntegerType(), True),
        _c("product_id", T.StringType(), True, max_len=50),
        _c("product_category", T.StringType(), max_len=100),
        _c("product_name_length", T.ShortType()),
        _c("product_description_len", T.IntegerType()),
        _c("product_photos_qty", T.ShortType()),
        _c("product_weight_g", MONEY),
        _c("product_length_cm", SIZE),
        _c("product_height_cm", SIZE),
        _c("product_width_cm", SIZE),
        *VERSION_COLUMNS,
    ),
    "dim_seller": (
        _c("seller_key", T.IntegerType(), True),
        _c("seller_id", T.StringType(), True, max_len=50),
        _c("seller_city", T.StringType(), max_len=100),
        _c("seller_state", T.StringType(), max_len=2),
        _c("seller_zip_code", T.StringType(), max_len=10),
    ),
    "dim_payment_type": (
        _c("payment_type_key", T.IntegerType(), True),
        _c("payment_type", T.StringType(), True, max_len=30),
    ),
    "fact_orders": (
        _c("order_key", T.LongType(), True),
        _c("order_id", T.StringType(), True, max_len=50),
        _c("order_item_id", T.ShortType(), True),
        _c("customer_key", T.IntegerType(), True),
        _c("product_key", T.IntegerType(), True),
        _c("seller_key", T.IntegerType(), True),
        _c("order_purchase_date_key", T.IntegerType(), True),
        _c("order_delivered_date_key", T.IntegerType()),
        _c("payment_type_key", T.IntegerType()),
        _c("price", MONEY, True),
        _c("freight_value", MONEY),
        _c("payment_value", MONEY),
        _c("payment_installments", T.ShortType()),
        _c("review_score", T.ShortType()),
        _c("delivery_days", T.IntegerType()),
        _c("order_status", T.StringType(), max_len=20),
        _c("etl_loaded_at", TS, True, "load_time"),
        _c("etl_batch_id", T.StringType(), max_len=30),
    ),
    "fact_returns": (
        _c("return_key", T.LongType(), True),
        _c("order_id", T.StringType(), True, max_len=50),
        _c("customer_key", T.IntegerType()),
        _c("product_key", T.IntegerType()),
        _c("cancel_date_key", T.IntegerType()),
        _c("original_price", MONEY),
        _c("review_score", T.ShortType()),
        _c("cancellation_reason", T.StringType(), default="customer_request", max_len=50),
        _c("etl_loaded_at", TS, True, "load_time"),
    ),
    "etl_audit_log": (
        _c("log_id", T.LongType(), True),
        _c("batch_id", T.StringType(), True, max_len=30),
        _c("table_name", T.StringType(), True, max_len=60),
        _c("rows_inserted", T.IntegerType(), default=0),
        _c("rows_updated", T.IntegerType(), default=0),
        _c("rows_skipped", T.IntegerType(), default=0),
        _c("status", T.StringType(), default="success", max_len=20),
        _c("run_at", TS, True, "load_time"),
        _c("notes", T.StringType()),
    ),
}

# Warehouse tables in load order, as named in the audit log.
LOAD_ORDER: tuple[str, ...] = (
    "dim_date",
    "dim_payment_type",
    "dim_seller",
    "dim_customer",
    "dim_product",
    "fact_orders",
)
AUDIT_SCHEMA_PREFIX = "dw."


def spec_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c.name, c.dtype, not c.required) for c in WAREHOUSE_SPECS[table]]
    )


# Text length limits (characters) of the raw columns that feed warehouse columns.
RAW_LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "shop_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 30},
    "shop_customers": {
        "customer_id": 50,
        "customer_state": 2,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
    },
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {
        "seller_id": 50,
        "seller_state": 2,
        "seller_zip_code_prefix": 10,
        "seller_city": 100,
    },
}
