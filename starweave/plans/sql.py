"""SQL over a stored warehouse: its tables as views ``dw.<table>`` of one set of snapshots."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from starweave.plans.storage import RUN_COLUMN, Warehouse
from starweave.specs import AUDIT_SCHEMA_PREFIX, WAREHOUSE_SPECS

DATABASE = AUDIT_SCHEMA_PREFIX.rstrip(".")
_lock = threading.Lock()


def _quoted(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _definition(wh: Warehouse, table: str, runs: list[str]) -> str:
    columns = [(c.name, c.dtype.simpleString()) for c in WAREHOUSE_SPECS[table]]
    sources, names = wh.sources(table, runs)
    if not sources:
        return f"SELECT {', '.join(f'CAST(NULL AS {t}) AS {n}' for n, t in columns)} WHERE false"
    listed = ", ".join("'" + r.replace("\\", "\\\\").replace("'", "\\'") + "'" for r in names)
    where = f" WHERE {RUN_COLUMN} IN ({listed})" if names else ""
    return " UNION ALL ".join(f"SELECT {', '.join(n for n, _ in columns)} FROM parquet.{_quoted(s)}{where}" for s in sources)


def create_views(wh: Warehouse) -> None:
    """Define a view for each warehouse table as the last completed load left it.

    All views name snapshots that were complete at one moment, so a load that commits
    meanwhile shows in none of them. A table that was never loaded is empty.
    """
    runs = wh.committed_runs()
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for table in WAREHOUSE_SPECS:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.{table} AS {_definition(wh, table, runs)}")


def query(wh: Warehouse, text: str) -> DataFrame:
    """Run one SQL query over the warehouse's tables ``dw.fact_orders``, ``dw.dim_date`` and so on.

    The result keeps the snapshots that it was made from, even if the views are later
    defined anew for another warehouse or a newer load.
    """
    with _lock:
        create_views(wh)
        return wh.spark.sql(text)
