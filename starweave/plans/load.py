"""Warehouse loads: the full build and the incremental load of one extract day.

Both run the same six steps in order (calendar, payment types, sellers,
customers, products, facts). Each step writes its table before the next step
reads it and records one audit row; the rows are appended in load order. A
failing step records a 'failed' row and re-raises, leaving earlier tables
loaded and audited.

* Full load (``day=None``): every feed row is the batch; on an empty warehouse
  the Type 2 dimensions are built with each extract day as a change batch.
* Incremental load (``day=d``): only rows filed on ``d`` are merged into the Type 2
  dimensions; unseen payment types, sellers and order lines are added. It reads the
  rows filed since the last load and those that wait (``plans.waiting``), not all
  history. Running a day again adds nothing, and a day older than the newest version
  is rejected. Rows that turn up later under an earlier day need a full load.

Dimension snapshots, facts, waiting rows and audit rows become visible together when the
load commits. A load cut short therefore leaves nothing that a retry could mistake for
earlier data, and the retry reports the same counts as a clean load.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.calendar import build_dim_date
from starweave.operators.dimensions import (
    build_dim_customer,
    build_dim_payment_type,
    build_dim_product,
    build_dim_seller,
    spec_columns,
    translate_categories,
)
from starweave.operators.facts import (
    LINE_KEY,
    fact_extract,
    fact_rows,
    keyed_items,
    keyed_orders,
    quarantine_rows,
    resolve_extract,
    with_member_ids,
)
from starweave.operators.keys import max_key
from starweave.operators.scd2 import Scd2Result, snapshot_counts
from starweave.plans.audit import (
    AuditEntry,
    append_audit,
    audited_complete,
    audited_tables,
    batch_rows,
    next_log_id,
)
from starweave.plans.gate import FACT_COLUMNS, Gate, broken_rules
from starweave.plans.storage import PARTLY, Warehouse, create_star_schema, ensure_checkpoint_dir, materialize, new_run_id
from starweave.plans.waiting import all_waiting, covered_through, keep_waiting, waiting_with
from starweave.sources.raw import Feeds, newest_file_day
from starweave.sources.staging import stage_extracts, staged_feeds
from starweave.specs import LOAD_ORDER

VERSIONED = ("dim_customer", "dim_product")

QUARANTINE_TABLE = "fact_quarantine"


log = logging.getLogger(__name__)


class LoadRejected(ValueError):
    """The load day is older than the newest dimension version."""


def newest_version_day(wh: Warehouse) -> dt.date | None:
    days = []
    for t in VERSIONED:
        if wh.has(t):
            days.append(wh.read_open(t)[0].agg(F.max("effective_date")).first()[0])
    days = [d for d in days if d is not None]
    return max(days) if days else None


def load_batch(
    feeds: Feeds,
    wh: Warehouse,
    batch_id: str,
    loaded_at: dt.datetime,
    day: dt.date | None = None,
    gate: Gate | None = None,
) -> DataFrame:
    """Run the six load steps and return this batch's audit rows.

    With a ``gate`` rows that break a constraint of their table are refused before it is
    written, listed in ``refused_rows`` and counted as skipped.

    ``feeds`` are the raw feeds; with ``day`` they are cut to rows filed up to
    that day. A batch already audited as complete is not applied again.
    """
    ensure_checkpoint_dir(wh.spark)
    if audited_complete(wh, batch_id, len(LOAD_ORDER)):
        return batch_rows(wh, batch_id)
    if day is not None:
        newest = newest_version_day(wh)
        if newest is not None and day < newest:
            raise LoadRejected(f"load day {day} is older than the newest version ({newest})")
        staging = feeds.filed_through(day)
        on_day = feeds.filed_between(day, day)
        covered = covered_through(wh)
        recent = staging if covered is None else feeds.filed_between(min(covered + dt.timedelta(days=1), day), day)
    else:
        staging = on_day = recent = feeds
        covered = None
    run_id = new_run_id(batch_id)
    written: dict[str, DataFrame] = {}

    def stored(table: str) -> DataFrame | None:
        """A table as this load has written it, or else as earlier loads left it.

        Of a Type 2 dimension, closed versions of earlier loads are left out.
        """
        if table in written:
            return written[table]
        rows = None
        if wh.has(table):
            rows = wh.read_open(table)[0] if table in VERSIONED else wh.read(table)
        return None if rows is None or rows.isEmpty() else rows

    def admitted(table: str, rows: DataFrame) -> DataFrame:
        return rows if gate is None else gate.admit_members(table, rows)

    def refused(table: str) -> int:
        return 0 if gate is None else gate.count(table)

    def write(table: str, rows: DataFrame, sort_by: list[str] | None = None, final: Column | None = None) -> int:
        written[table], n = wh.write_snapshot(table, rows, sort_by, {"n": F.count("*")}, spec_columns(table), run_id, final)
        return n["n"]

    def versioned(table: str, build: Callable[[DataFrame | None], Scd2Result]) -> tuple[int, int, int]:
        """Merge a Type 2 dimension: versions opened and closed, batch rows that opened none.

        Only current versions are read and written anew; those that the merge closes are kept apart.
        The greatest key belongs to a current version, so new keys go on from there.
        """
        old, member = stored(table), table.removeprefix("dim_")
        merged = build(old)
        scattered = old is not None and wh.read_open(table)[1]
        write(table, merged.dimension, [f"{member}_id"], None if scattered else ~F.col("is_current"))
        opened, closed, skipped = snapshot_counts(old, written[table], f"{member}_key", merged.batch_rows)
        return opened, closed, skipped + refused(table)

    def calendar() -> tuple[int, int, int]:
        return (0 if stored("dim_date") is not None else write("dim_date", build_dim_date(wh.spark).coalesce(1))), 0, 0

    def payment_types() -> tuple[int, int, int]:
        old = stored("dim_payment_type")
        before = old.count() if old is not None else 0
        built = build_dim_payment_type(admitted("dim_payment_type", recent["order_payments"]), old)
        return write("dim_payment_type", built.dimension.coalesce(1)) - before, 0, refused("dim_payment_type")

    def sellers() -> tuple[int, int, int]:
        old = stored("dim_seller")
        before = old.count() if old is not None else 0
        inserted = write("dim_seller", build_dim_seller(admitted("dim_seller", recent["sellers"]), old).dimension, ["seller_id"]) - before
        seen = (recent if covered else on_day)["sellers"].select("seller_id", "file_date").distinct().count()
        return inserted, 0, seen - inserted

    def customers() -> tuple[int, int, int]:
        rows = admitted("dim_customer", on_day["shop_customers"])
        return versioned("dim_customer", lambda old: build_dim_customer(rows, staging["geolocation"], old))

    def products() -> tuple[int, int, int]:
        rows = on_day["products"]
        if gate is not None:
            rows = admitted("dim_product", translate_categories(rows, staging["category_translation"])).select(rows.columns)
        return versioned("dim_product", lambda old: build_dim_product(rows, staging["category_translation"], old))

    def facts() -> tuple[int, int, int]:
        existing = stored("fact_orders")
        use_stored = covered is not None and existing is not None
        found = waiting_with(recent, staging, wh) if use_stored else all_waiting(staging, existing)
        dims = [stored(d) for d in ("dim_date", "dim_customer", "dim_product", "dim_seller", "dim_payment_type")]
        extract = fact_extract(
            keyed_orders(found.rows["shop_orders"], dims[1]),
            keyed_items(found.rows["order_items"], dims[2], dims[3]),
            found.rows["order_payments"],
            found.rows["order_reviews"],
            unmatched=True,
        )
        outcome = F.when(~F.col("has_line"), "no_line").when(~F.col("has_order"), "no_order").otherwise(F.col("outcome"))
        lines = resolve_extract(extract, *dims).withColumn("outcome", outcome)
        resolved = F.col("outcome").isin("loaded", "quarantined")
        if gate is not None:
            # lines that the gate refuses are marked before they are written, so that one write does
            broken = broken_rules("fact_orders", {c: c for c in FACT_COLUMNS})
            unfit = resolved & (F.size(broken) > 0)
            rules = F.concat_ws(",", F.transform(broken, lambda b: F.concat_ws(" ", b["column_name"], b["rule"])))
            marks = {"reason": rules, "outcome": F.lit("quarantined")}
            lines = lines.withColumns({c: F.when(unfit, mark).otherwise(F.col(c)) for c, mark in marks.items()})
        lines = materialize(lines, "fact-lines")
        if gate is not None:
            gate.admit("fact_orders", lines.where(resolved), F.concat_ws("/", *LINE_KEY), {c: c for c in FACT_COLUMNS})
        left = materialize(lines.where(~F.col("outcome").isin("loaded", "no_line")), "waiting")
        left = materialize(with_member_ids(left, dims[2], dims[3]), "waiting")
        wh.append(QUARANTINE_TABLE, quarantine_rows(left, batch_id), run_id)
        start = max_key(existing, "order_key") if existing is not None else 0
        rows = fact_rows(lines.where(F.col("outcome") == "loaded"), batch_id, loaded_at, start)
        wh.append("fact_orders", rows.sortWithinPartitions(*LINE_KEY), run_id)
        without_line = lines.where(F.col("outcome") == "no_line").select("order_id")
        keep_waiting(wh, found, left, without_line, day or newest_file_day(staging), run_id)
        counts = {r[0]: r[1] for r in lines.groupBy("outcome").count().collect()}
        skipped = counts.get("dropped", 0) + counts.get("quarantined", 0)
        return counts.get("loaded", 0), 0, skipped + (counts.get("no_order", 0) if day else 0)

    steps = {
        "dim_date": calendar,
        "dim_payment_type": payment_types,
        "dim_seller": sellers,
        "dim_customer": customers,
        "dim_product": products,
        "fact_orders": facts,
    }
    # One audit row per table, in load order. They are appended together, and one marker
    # makes them visible with everything that the run has written. If a step fails, the
    # tables finished before it are kept and audited, and the batch goes on after them.
    entries: list[AuditEntry] = []
    finished = audited_tables(wh, batch_id)
    for table in LOAD_ORDER:
        if table in finished:
            continue
        started = time.monotonic()
        try:
            ins, upd, skip = steps[table]()
            log.info("%s %s: %.1fs", batch_id, table, time.monotonic() - started)
        except Exception as exc:
            if gate is not None:
                gate.write(wh, [e.table_name for e in entries], run_id + PARTLY)
            entries.append(AuditEntry(batch_id, table, loaded_at, status="failed", notes=str(exc)))
            append_audit(wh, entries, next_log_id(wh), run_id + PARTLY)
            wh.commit(run_id + PARTLY)
            raise
        entries.append(AuditEntry(batch_id, table, loaded_at, ins, upd, skip))
    if gate is not None:
        gate.write(wh, [e.table_name for e in entries], run_id)
    append_audit(wh, entries, next_log_id(wh), run_id)
    wh.commit(run_id)
    return batch_rows(wh, batch_id)


def warehouse_load(feeds: Feeds, wh: Warehouse, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Full build from staged extracts, auditing each table load."""
    return load_batch(feeds, wh, batch_id, loaded_at, None)


def checked_load(feeds: Feeds, wh: Warehouse, batch_id: str, loaded_at: dt.datetime, day: dt.date | None = None) -> DataFrame:
    """A full or one-day load that refuses rows breaking a constraint of their table.

    Warehouse tables that do not exist yet are created first. A refused customer, product
    or seller row counts as never delivered, so the next row of its id is taken.
    """
    create_star_schema(wh)
    return load_batch(feeds, wh, batch_id, loaded_at, day, Gate())


def incremental_load(feeds: Feeds, wh: Warehouse, day: dt.date, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Apply one later extract day to a loaded warehouse."""
    return load_batch(feeds, wh, batch_id, loaded_at, day)


def load_from_csv(
    csv_dir: str, staging: Warehouse, wh: Warehouse, batch_id: str, loaded_at: dt.datetime
) -> DataFrame:
    """Stage the header CSV files of a folder, then load the warehouse from the staging tables.

    A feed without a file keeps its earlier staging table, which the load then uses.
    Returns the batch's audit rows.
    """
    stage_extracts(wh.spark, csv_dir, staging, batch_id, loaded_at, suffix="csv")
    return warehouse_load(staged_feeds(staging), wh, batch_id, loaded_at)
