"""Work on a warehouse that is already loaded: reports, a fresher fact, repaired keys.

Nothing here loads feeds into the given warehouse. Results go to a warehouse of
their own, so the loaded tables never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import batch_label, midnight
from starweave.operators import reports as R
from starweave.operators.facts import fact_returns, refresh_lines, with_cancel_date
from starweave.operators.geography import build_dim_geography
from starweave.plans.audit import AuditEntry, append_audit, audit_log
from starweave.plans.storage import Warehouse, materialize, new_run_id
from starweave.sources.raw import Feeds


def refresh_reports(wh: Warehouse, reports: Warehouse) -> DataFrame:
    """Write the six business reports over a stored warehouse as tables of ``reports``.

    Each replaces the last table of its name. Returns rows and revenue per report.
    """
    fact, dim_product = wh.read("fact_orders"), wh.read("dim_product")
    frames = {
        "monthly_revenue": R.monthly_revenue(fact, wh.read("dim_date")),
        "category_revenue_top20": R.category_revenue_top20(fact, dim_product),
        "state_revenue": R.state_revenue(fact, wh.read("dim_customer")),
        "delivery_performance": R.delivery_performance(fact),
        "scd2_version_audit": R.version_audit(dim_product, "product_id"),
        "etl_audit_recent": R.etl_audit_recent(audit_log(wh)),
    }
    summary = None
    for name, frame in frames.items():
        written, _ = reports.write_snapshot(name, frame)
        revenue = next((c for c in ("gross_revenue", "revenue") if c in written.columns), None)
        total = F.sum(revenue) if revenue else F.lit(None)
        row = written.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("report_rows"),
            total.cast("decimal(20,2)").alias("revenue"),
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def refresh_fact(
    fact: DataFrame, dims: Warehouse, feeds: Feeds, target: Warehouse, batch_id: str, loaded_at: dt.datetime
) -> DataFrame:
    """Write ``fact`` to ``target`` with its orders' present status, delivery, payment and review.

    Lines keep the dimension versions they were loaded with. The audit row counts
    changed lines as updated and the others as skipped.
    """
    lines = refresh_lines(
        fact,
        feeds["shop_orders"],
        feeds["order_payments"],
        feeds["order_reviews"],
        dims.read("dim_date"),
        dims.read("dim_payment_type"),
    )
    lines = materialize(lines, "refreshed-lines")
    changed, same = lines.agg(F.count_if("changed"), F.count_if(~F.col("changed"))).first()
    written, _ = target.write_snapshot("fact_orders", lines, keep=fact.columns)
    append_audit(target, [AuditEntry(batch_id, "fact_orders", loaded_at, 0, changed, same)])
    return written


def load_geography(feeds: Feeds, wh: Warehouse, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Write the geography dimension, keeping known prefixes and their keys, and audit it."""
    existing = wh.read("dim_geography") if wh.has("dim_geography") else None
    known = existing.count() if existing is not None else 0
    built = build_dim_geography(feeds["geolocation"], feeds["shop_customers"], feeds["sellers"], existing)
    written, n = wh.write_snapshot("dim_geography", built, metrics={"all": F.count(F.lit(1))})
    append_audit(wh, [AuditEntry(batch_id, "dim_geography", loaded_at, n["all"] - known, 0, known)])
    return written


def load_returns(fact: DataFrame, wh: Warehouse, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Append the cancelled lines of ``fact`` that ``wh`` does not hold yet to its returns fact."""
    existing = wh.read("fact_returns") if wh.has("fact_returns") else None
    run_id = new_run_id(batch_id)
    wh.append("fact_returns", fact_returns(fact, loaded_at, existing), run_id)
    added = wh.spark.read.parquet(f"{wh.path('fact_returns')}/load_run={run_id}").count()
    append_audit(wh, [AuditEntry(batch_id, "fact_returns", loaded_at, added, 0, 0)], run_id=run_id)
    wh.commit(run_id)
    return wh.read("fact_returns")


def replay_returns(fact: DataFrame, orders: DataFrame, dim_date: DataFrame, wh: Warehouse) -> DataFrame:
    """Add the returns of every extract day to ``wh``: lines loaded by then whose order was cancelled by then.

    A return's load time is the day on which both were known. Each such day has an audit
    row, under the batch label of the day. Days applied before add nothing.
    """
    lines = with_cancel_date(fact, orders)
    known = F.greatest("cancel_date", F.to_date("etl_loaded_at"))
    existing = wh.read("fact_returns") if wh.has("fact_returns") else None
    run_id = new_run_id("returns")
    rows = materialize(fact_returns(lines, known, existing, dim_date, "cancel_date"), "returns")
    wh.append("fact_returns", rows, run_id)
    days = rows.groupBy(F.to_date("etl_loaded_at").alias("day")).count().orderBy("day").collect()
    append_audit(wh, [AuditEntry(batch_label(r["day"]), "fact_returns", midnight(r["day"]), r["count"]) for r in days], run_id=run_id)
    wh.commit(run_id)
    return wh.read("fact_returns")
