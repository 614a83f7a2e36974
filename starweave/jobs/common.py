"""Shared set-up of the jobs: reading feeds and building a warehouse from them.

Every job takes a Spark session and the folder holding the raw extract Parquet
files, and returns a DataFrame. Jobs that report on the warehouse share one full
build per input folder and session: its tables are written once under the
session's shared work folder and never changed afterwards, so later reports
read them instead of rebuilding. Jobs that change a warehouse build their own.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.dimensions import (
    build_dim_customer,
    build_dim_payment_type,
    build_dim_product,
    build_dim_seller,
    spec_columns,
)
from starweave.plans.load import warehouse_load
from starweave.plans.storage import Warehouse, file_stamps, new_run_dir
from starweave.sources.raw import Feeds, raw_path
from starweave.specs import RAW_TABLES

FULL_BATCH_ID = "batch_full"
FULL_LOADED_AT = dt.datetime(2019, 2, 1)

_lock = threading.Lock()
_built: dict[tuple, str] = {}


def feeds(spark: SparkSession, raw_dir: str) -> Feeds:
    return Feeds.read(spark, raw_dir)


def _input_key(spark: SparkSession, raw_dir: str, what: str) -> tuple:
    """Names a build of ``what`` in this session from the feeds as their files stand now."""
    files = tuple(file_stamps(spark, raw_path(raw_dir, name)) for name in RAW_TABLES)
    return what, spark.sparkContext.applicationId, raw_dir, files


def fresh_warehouse(spark: SparkSession, prefix: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, prefix))


def full_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse fully loaded from ``raw_dir`` (built once per session and input)."""
    key = _input_key(spark, raw_dir, "full")
    with _lock:
        root = _built.get(key)
        if root is not None:
            return Warehouse(spark, root)
        wh = fresh_warehouse(spark)
        warehouse_load(feeds(spark, raw_dir), wh, FULL_BATCH_ID, FULL_LOADED_AT)
        _built[key] = wh.root
        return wh


#: How each dimension is built from the feeds that it needs.
DIMENSIONS = {
    "dim_payment_type": lambda f: build_dim_payment_type(f["order_payments"], None),
    "dim_seller": lambda f: build_dim_seller(f["sellers"], None),
    "dim_customer": lambda f: build_dim_customer(f["shop_customers"], f["geolocation"], None),
    "dim_product": lambda f: build_dim_product(f["products"], f["category_translation"], None),
}


def dimension(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One dimension of the full load, built from its own feeds alone (once per session and input)."""
    key, full = _input_key(spark, raw_dir, table), _input_key(spark, raw_dir, "full")
    with _lock:
        if full in _built:
            return Warehouse(spark, _built[full]).read(table)
        if key not in _built:
            wh = fresh_warehouse(spark, table)
            wh.write_snapshot(table, DIMENSIONS[table](feeds(spark, raw_dir)).dimension, keep=spec_columns(table))
            _built[key] = wh.root
        return Warehouse(spark, _built[key]).read(table)


def replayed_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """Every extract day of ``raw_dir`` applied in order (built once per session and input)."""
    from starweave.plans.replay import replay_days

    key = _input_key(spark, raw_dir, "replay")
    with _lock:
        root = _built.get(key)
        if root is not None:
            return Warehouse(spark, root)
        wh = fresh_warehouse(spark, "replay")
        replay_days(feeds(spark, raw_dir), wh)
        _built[key] = wh.root
        return wh


def _sql_file(name: str) -> str:
    path = os.path.join(os.path.dirname(__file__), f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def result_sql(name: str) -> str:
    """SQL (DuckDB dialect) stating what the query ``name`` returns over the raw tables.

    A file may build on other statements named on a ``-- uses:`` line; they are
    placed before it as common table expressions.
    """
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_sql_file(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _sql_file(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_sql_file(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


# Statements that are building blocks rather than registered queries.
SQL_BUILDING_BLOCKS = ("resolved_lines",)


def result_sql_names() -> list[str]:
    here = os.path.dirname(__file__)
    return sorted(f[:-4] for f in os.listdir(here) if f.endswith(".sql") and f[:-4] not in SQL_BUILDING_BLOCKS)
