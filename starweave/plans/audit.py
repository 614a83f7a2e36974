"""The append-only ETL audit log: one row per table load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.keys import max_key
from starweave.plans.storage import Warehouse, new_run_id
from starweave.specs import AUDIT_SCHEMA_PREFIX, spec_schema

AUDIT_TABLE = "etl_audit_log"
AUDIT_COLUMNS = ["batch_id", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status", "run_at"]


@dataclass
class AuditEntry:
    batch_id: str
    table_name: str
    run_at: dt.datetime
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_skipped: int | None = None
    status: str | None = None
    notes: str | None = None


def audit_log(wh: Warehouse) -> DataFrame:
    return wh.read_or_empty(AUDIT_TABLE, spec_schema(AUDIT_TABLE))


def next_log_id(wh: Warehouse) -> int:
    return (max_key(audit_log(wh), "log_id") if wh.has(AUDIT_TABLE) else 0) + 1


def append_audit(wh: Warehouse, entries: list[AuditEntry], first_id: int | None = None, run_id: str | None = None) -> int:
    """Append entries in the given order; counts default to 0 and status to 'success'.

    ``log_id`` continues after the largest id in the log (or from ``first_id``),
    so later appends get larger ids. The rows are a handful of load summaries,
    built on the driver. With ``run_id`` they become visible when that run commits,
    together with the rows it loaded; otherwise at once. Returns the next free id.
    """
    start = (first_id if first_id is not None else next_log_id(wh)) - 1
    rows = [
        (
            start + i + 1,
            e.batch_id,
            e.table_name if e.table_name.startswith(AUDIT_SCHEMA_PREFIX) else AUDIT_SCHEMA_PREFIX + e.table_name,
            0 if e.rows_inserted is None else int(e.rows_inserted),
            0 if e.rows_updated is None else int(e.rows_updated),
            0 if e.rows_skipped is None else int(e.rows_skipped),
            e.status or "success",
            e.run_at,
            e.notes,
        )
        for i, e in enumerate(entries)
    ]
    df = wh.spark.createDataFrame(rows, spec_schema(AUDIT_TABLE))
    run = run_id or new_run_id("audit")
    wh.append(AUDIT_TABLE, df.coalesce(1), run)
    if run_id is None:
        wh.commit(run)
    return start + len(rows) + 1


def audited_tables(wh: Warehouse, batch_id: str | None = None) -> set[str]:
    """Tables with a successful audit row, of one batch or of any."""
    done = audit_log(wh).where(F.col("status") == "success")
    done = done if batch_id is None else done.where(F.col("batch_id") == batch_id)
    return {r[0].removeprefix(AUDIT_SCHEMA_PREFIX) for r in done.select("table_name").distinct().collect()}


def batch_rows(wh: Warehouse, batch_id: str) -> DataFrame:
    """The newest audit row of each table of one batch in append order, with the reported columns."""
    rows = audit_log(wh).where(F.col("batch_id") == batch_id)
    newest = rows.groupBy("table_name").agg(F.max("log_id").alias("log_id"))
    return rows.join(newest, ["table_name", "log_id"], "left_semi").orderBy("log_id").select(*AUDIT_COLUMNS)


def audited_complete(wh: Warehouse, batch_id: str, tables: int = 6) -> bool:
    """True when the batch has a successful audit row for each of its tables."""
    return len(audited_tables(wh, batch_id)) >= tables
