"""Refusing rows that break a warehouse table's constraints before the table is written.

A column may be required, limited in length or limited in size by its declared type
(``specs.WAREHOUSE_SPECS``). A refused row counts as never delivered, and every rule that
it breaks is listed in the append table ``refused_rows``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.plans.storage import Warehouse
from starweave.specs import AUDIT_SCHEMA_PREFIX, WAREHOUSE_SPECS

REFUSED_TABLE = "refused_rows"
REFUSED_SCHEMA = "table_name string, natural_key string, column_name string, rule string"

#: By dimension: its natural key, and the feed column behind each checked warehouse column.
FEED_COLUMNS = {
    "dim_payment_type": ("payment_type", {"payment_type": "payment_type"}),
    "dim_seller": (
        "seller_id",
        {"seller_id": "seller_id", "seller_city": "seller_city", "seller_state": "seller_state", "seller_zip_code": "seller_zip_code_prefix"},
    ),
    "dim_customer": (
        "customer_id",
        {
            "customer_id": "customer_id",
            "customer_city": "customer_city",
            "customer_state": "customer_state",
            "customer_zip_code": "customer_zip_code_prefix",
        },
    ),
    "dim_product": ("product_id", {"product_id": "product_id", "product_category": "product_category"}),
}
#: Checked columns of fact lines; a line without customer or product version is dropped, not refused.
FACT_COLUMNS = ("order_id", "order_item_id", "seller_key", "order_purchase_date_key", "price", "payment_value", "order_status")


def broken_rules(table: str, columns: Mapping[str, str]) -> Column:
    """Array of (column_name, rule) that a row breaks; ``columns`` maps warehouse columns to the row's."""
    rules = []
    for spec in WAREHOUSE_SPECS[table]:
        if spec.name not in columns:
            continue
        value = F.col(columns[spec.name])
        if spec.required:
            rules.append((spec.name, "not_null", value.isNull()))
        if spec.max_len is not None:
            rules.append((spec.name, "too_long", F.char_length(value) > spec.max_len))
        if isinstance(spec.dtype, T.DecimalType):
            limit = F.lit(10 ** (spec.dtype.precision - spec.dtype.scale)).cast("decimal(38,0)")
            rules.append((spec.name, "too_large", F.abs(value) >= limit))
    found = [F.when(broken, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"))) for name, rule, broken in rules]
    return F.array_compact(F.array(*found))


class Gate:
    """Splits the rows of one load into those that may be written and those that may not."""

    def __init__(self) -> None:
        self.refused: dict[str, DataFrame] = {}

    def admit(self, table: str, rows: DataFrame, key: Column, columns: Mapping[str, str]) -> DataFrame:
        """The rows that break no rule; the others are remembered under ``key``."""
        checked = rows.withColumn("_broken", broken_rules(table, columns))
        self.refused[table] = checked.where(F.size("_broken") > 0).select(key.cast("string").alias("natural_key"), "_broken", *rows.columns)
        return checked.where(F.size("_broken") == 0).drop("_broken")

    def admit_members(self, table: str, rows: DataFrame) -> DataFrame:
        """Feed rows that may enter a dimension. A missing payment type makes no member and is no fault."""
        key, columns = FEED_COLUMNS[table]
        return self.admit(table, rows.where(F.col(key).isNotNull()) if table == "dim_payment_type" else rows, F.col(key), columns)

    def count(self, table: str) -> int:
        """Refused members or, where a feed tells days, refused rows of members and days."""
        rows = self.refused[table]
        days = [c for c in ("file_date",) if c in rows.columns and table != "dim_payment_type"]
        return rows.select("natural_key", *days).distinct().count()

    def write(self, wh: Warehouse, tables: Collection[str], run_id: str) -> None:
        """Append every rule broken for these tables once, visible when the run commits."""
        found = wh.spark.createDataFrame([], REFUSED_SCHEMA)
        for table in [t for t in tables if t in self.refused]:
            each = self.refused[table].select("natural_key", F.explode("_broken").alias("b")).distinct()
            found = found.union(each.select(F.lit(AUDIT_SCHEMA_PREFIX + table), "natural_key", "b.column_name", "b.rule"))
        wh.append(REFUSED_TABLE, found, run_id)
