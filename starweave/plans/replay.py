"""Apply a run of extract days to a warehouse in one set-based pass.

Loading day after day (each day merging its rows into the Type 2 dimensions and
appending the order lines that resolve by then) would run hundreds of small
jobs, one after the other. This module computes the same end state, the same
fact rows and the same per-day audit rows with a handful of distributed joins:

* **Dimensions.** Type 2 merging of several days at once is exact (see
  ``operators.scd2``); a member's first version day is when it becomes known.
  Payment types and sellers enter on the first day they are filed.
* **Facts.** A filed row holds until the next one of its line or order. Where the days of a
  line's row and of its order's row overlap, the first days of its customer, product and
  seller tell from when on the line can be loaded. The fact row is then built from the
  staging as of the first such day: the order's and line's rows, payments and reviews filed
  up to it, and the dimension versions valid on it.
* **Audit and restart.** Every day gets its six audit rows. They become visible
  together with all tables of the run by one marker, so an interrupted run leaves no
  trace and a restart resumes after the last day audited as complete.

Feed rows move to the partition of their order once, and all states of a line are worked
out there. They are bounded by how often the line and its order were re-sent, so the work
grows with the data, not with the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import batch_label, lateness_days, midnight
from starweave.operators.calendar import build_dim_date
from starweave.operators.dimensions import (
    build_dim_customer,
    build_dim_product,
    conform_to,
    seller_members,
)
from starweave.operators.facts import LINE_KEY, role_date_keys
from starweave.operators.keys import assign_keys, max_key
from starweave.operators.scd2 import version_counts
from starweave.plans.audit import (
    AUDIT_TABLE,
    AuditEntry,
    append_audit,
    audit_log,
    next_log_id,
)
from starweave.plans.load import QUARANTINE_TABLE, LoadRejected
from starweave.plans.storage import Warehouse, ensure_checkpoint_dir, materialize, new_run_id
from starweave.sources.raw import Feeds, extract_days
from starweave.specs import CALENDAR_END, CALENDAR_START, LOAD_ORDER

#: From when until when each line waited in quarantine, and why.
WAITING_SPELLS = "quarantine_spells"
REPLAY_PREFIX = "batch_"
DAY_BATCH = "^batch_[0-9]{8}$"


def applied_days(wh: Warehouse) -> list[dt.date]:
    """Extract days whose six audit rows are all present and successful."""
    if not wh.has(AUDIT_TABLE):
        return []
    log = audit_log(wh).where(F.col("batch_id").rlike(DAY_BATCH) & (F.col("status") == "success"))
    done = log.groupBy("batch_id", "run_at").agg(F.count_distinct("table_name").alias("n")).where(
        F.col("n") >= len(LOAD_ORDER)
    )
    return sorted(r["run_at"].date() for r in done.select("run_at").collect())


def _stored(wh: Warehouse, table: str) -> DataFrame | None:
    return wh.read(table) if wh.has(table) else None


def replay_days(feeds: Feeds, wh: Warehouse, through: dt.date | None = None) -> list[dt.date]:
    """Apply every extract day after the last completed one, up to ``through``.

    Returns the days applied (ascending). Days already audited as complete are
    never applied again; a day older than the newest applied one is never
    applied at all.
    """
    spark = wh.spark
    ensure_checkpoint_dir(spark)
    done = applied_days(wh)
    last = done[-1] if done else None
    days_df = extract_days(feeds)
    if last is not None:
        days_df = days_df.where(F.col("file_date") > F.lit(last))
    if through is not None:
        days_df = days_df.where(F.col("file_date") <= F.lit(through))
    days = sorted(r[0] for r in days_df.collect())
    if not days:
        return []
    first, final = days[0], days[-1]
    run_id = new_run_id(f"replay-{first:%Y%m%d}-{final:%Y%m%d}")
    staging = feeds.filed_through(final)
    fresh = {n: staging[n].where(F.col("file_date") >= F.lit(first)) for n in ("shop_customers", "products", "sellers")}

    # a day older than the newest version is rejected before anything is written
    old_cust = _stored(wh, "dim_customer")
    old_prod = _stored(wh, "dim_product")
    newest = [d.agg(F.max("effective_date")).first()[0] for d in (old_cust, old_prod) if d is not None]
    newest = [d for d in newest if d is not None]
    if newest and first < max(newest):
        raise LoadRejected(f"extract day {first} is older than the newest version ({max(newest)})")

    # ---- calendar (reported on the first day when this run creates it) -------------------
    calendar_rows = 0
    dim_date = _stored(wh, "dim_date")
    if dim_date is None:
        dim_date, m = wh.write_snapshot("dim_date", build_dim_date(spark).coalesce(1), metrics={"n": F.count("*")}, run_id=run_id)
        calendar_rows = int(m["n"])

    # ---- payment types: enter on the first day they are filed ----------------------------
    old_types = _stored(wh, "dim_payment_type")
    firsts = (
        staging["order_payments"]
        .where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.min("file_date").alias("file_date"))
    )
    if old_types is not None:
        firsts = firsts.join(old_types.select("payment_type"), "payment_type", "left_anti")
    new_types = assign_keys(firsts, ["file_date", "payment_type"], "payment_type_key", max_key(old_types, "payment_type_key") if old_types is not None else 0)
    types_dim = conform_to("dim_payment_type", new_types)
    if old_types is not None:
        types_dim = old_types.unionByName(types_dim)
    types_dim, _ = wh.write_snapshot("dim_payment_type", types_dim.coalesce(1), run_id=run_id)
    type_counts = new_types.groupBy(F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("ins"))

    # ---- sellers: first attributes, enter on their first day -----------------------------
    old_sellers = _stored(wh, "dim_seller")
    members = seller_members(staging["sellers"])
    if old_sellers is not None:
        members = members.join(old_sellers.select("seller_id"), "seller_id", "left_anti")
    new_sellers = assign_keys(members, ["file_date", "seller_id"], "seller_key", max_key(old_sellers, "seller_key") if old_sellers is not None else 0)
    seller_dim = conform_to("dim_seller", new_sellers)
    if old_sellers is not None:
        seller_dim = old_sellers.unionByName(seller_dim)
    seller_dim, _ = wh.write_snapshot("dim_seller", seller_dim, sort_by=["seller_id"], run_id=run_id)
    seller_rows = fresh["sellers"].select("seller_id", "file_date").distinct()
    seller_ins = new_sellers.groupBy(F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("ins"))
    seller_seen = seller_rows.groupBy(F.col("file_date").alias("day")).agg(F.count(F.lit(1)).alias("seen"))
    seller_counts = seller_seen.join(seller_ins, "day", "full").select(
        "day", F.coalesce("ins", F.lit(0)).alias("ins"), (F.coalesce("seen", F.lit(0)) - F.coalesce("ins", F.lit(0))).alias("skip")
    )

    # ---- Type 2 dimensions: all days merged in one pass ----------------------------------
    cust = build_dim_customer(fresh["shop_customers"], staging["geolocation"], old_cust)
    cust_dim, _ = wh.write_snapshot("dim_customer", cust.dimension, sort_by=["customer_id"], run_id=run_id)
    prod = build_dim_product(fresh["products"], staging["category_translation"], old_prod)
    prod_dim, _ = wh.write_snapshot("dim_product", prod.dimension, sort_by=["product_id"], run_id=run_id)

    cust_counts = version_counts(old_cust, cust_dim, "customer_key", cust.batch_rows)
    prod_counts = version_counts(old_prod, prod_dim, "product_key", prod.batch_rows)

    # ---- facts ----------------------------------------------------------------------------
    old_fact = wh.read("fact_orders") if wh.has("fact_orders") else None
    day_table = spark.createDataFrame([(d,) for d in days], "day date")
    loaded, quarantined, spells, fact_counts = _resolve_lines(
        staging, first, final, old_fact, dim_date, cust_dim, prod_dim, seller_dim, types_dim, day_table
    )
    wh.append(QUARANTINE_TABLE, quarantined, run_id)
    wh.append(WAITING_SPELLS, spells, run_id)
    start = max_key(old_fact, "order_key") if old_fact is not None else 0
    keyed = assign_keys(loaded, ["_load_day", *LINE_KEY], "order_key", start, "long")
    rows = conform_to(
        "fact_orders",
        keyed.withColumn("etl_batch_id", F.concat(F.lit(REPLAY_PREFIX), F.date_format("_load_day", "yyyyMMdd")))
        .withColumn("etl_loaded_at", F.col("_load_day").cast("timestamp_ntz"))
        .withColumn("payment_value", F.col("payment_value").cast("decimal(10,2)")),
    )
    wh.append("fact_orders", rows.sortWithinPartitions(*LINE_KEY), run_id)

    # ---- audit: six rows per day, visible with the facts once the run commits ----------------
    counts = {
        "dim_payment_type": type_counts,
        "dim_seller": seller_counts,
        "dim_customer": cust_counts,
        "dim_product": prod_counts,
        "fact_orders": fact_counts(keyed),
        "dim_date": spark.createDataFrame([(first, calendar_rows)], "day date, ins int"),
    }
    per_day: dict[str, dict[dt.date, tuple[int, int, int]]] = {}
    for table, df in counts.items():
        cols = df.columns
        per_day[table] = {
            r["day"]: (
                int(r["ins"] or 0),
                int(r["upd"] or 0) if "upd" in cols else 0,
                int(r["skip"] or 0) if "skip" in cols else 0,
            )
            for r in df.where(F.col("day").between(F.lit(first), F.lit(final))).collect()
        }
    entries = []
    for d in days:
        label = batch_label(d)
        for table in LOAD_ORDER:
            ins, upd, skip = per_day.get(table, {}).get(d, (0, 0, 0))
            entries.append(AuditEntry(label, table, midnight(d), ins, upd, skip))
    append_audit(wh, entries, next_log_id(wh), run_id)
    wh.commit(run_id)
    return days


def _spans(rows: DataFrame, keys: list[str], first: dt.date, final: dt.date) -> DataFrame:
    """Filed rows with the days on which each is the latest of its key: from ``_from`` to before ``_until``.

    Exact copies leave one row. Days before ``first`` count as ``first``.
    """
    rest = [c for c in rows.columns if c not in keys and c != "file_date"]
    filed = Window.partitionBy(*keys).orderBy("file_date", *rest)
    return rows.select(
        "*",
        F.greatest("file_date", F.lit(first)).alias("_from"),
        F.coalesce(F.lead("file_date").over(filed), F.date_add(F.lit(final), 1)).alias("_until"),
    ).where("_from < _until")


def _versions(dim: DataFrame, member: str) -> DataFrame:
    """Per member of a Type 2 dimension the day it became known and its versions, few for each."""
    version = F.struct("effective_date", "expiry_date", F.col(f"{member}_key").alias("key"))
    return dim.groupBy(f"{member}_id").agg(
        F.min("effective_date").alias(f"_{member}_known"), F.array_sort(F.collect_list(version)).alias(f"_{member}_versions")
    )


def _key_on(versions: str, day: str) -> Column:
    """Key of the version that is valid on a day, NULL without one."""
    valid = F.filter(versions, lambda v: F.col(day).between(v["effective_date"], v["expiry_date"]))
    return F.get(valid, F.lit(0))["key"]


def _line_states(staging, first, final, old_fact, cust_dim, prod_dim, seller_dim) -> DataFrame:
    """What keeps each line not yet loaded out of the fact, and from which day on it can be loaded.

    A state holds from ``_cd`` to before ``_next`` for a line whose customer and product are
    known by then; ``reason`` names the failed load rules. ``_load_day`` is the first day
    without any. States after that day are left out. A line's first row has the day on which
    the line was filed as ``_entered``, also if the line has no state at all.

    Members are looked up per filed row. The rows then move once to the partition of their
    order, where all else about a line is worked out. ``seller_id`` is NULL where there is a
    ``seller_key``.
    """
    items = staging["order_items"].select(*LINE_KEY, "product_id", "seller_id", "price", "freight_value", "file_date")
    if old_fact is not None:
        items = items.join(old_fact.select(*LINE_KEY), LINE_KEY, "left_anti")
    known_sellers = staging["sellers"].groupBy("seller_id").agg(F.min("file_date").alias("_seller_known"))
    sellers = seller_dim.select("seller_id", "seller_key").join(known_sellers, "seller_id")
    # the key stands for a known seller's id while rows move
    unknown = F.when(F.col("seller_key").isNull(), F.col("seller_id")).alias("seller_id")
    items = items.join(F.broadcast(sellers), "seller_id", "left").select(
        *LINE_KEY, "product_id", "seller_key", unknown, "price", "freight_value", "file_date", "_seller_known"
    )
    items = items.join(_versions(prod_dim, "product"), "product_id", "left")
    lines = _spans(items.drop("product_id").repartition("order_id"), LINE_KEY, first, final)
    lines = lines.withColumn("_entered", F.min("_from").over(Window.partitionBy(*LINE_KEY))).drop("file_date")

    orders = staging["shop_orders"].select(
        F.col("order_id").alias("_order"),
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        lateness_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_days"),
        "file_date",
    )
    orders = orders.join(_versions(cust_dim, "customer"), "customer_id", "left").drop("customer_id").repartition("_order")
    orders = _spans(orders, ["_order"], first, final).drop("file_date")
    orders = orders.withColumnsRenamed({"_from": "_order_from", "_until": "_order_until"})
    same_days = (F.col("_from") < F.col("_order_until")) & (F.col("_order_from") < F.col("_until"))
    x = lines.join(orders, (F.col("order_id") == F.col("_order")) & same_days, "left")

    members_known = F.col("_customer_known").isNotNull() & F.col("_product_known").isNotNull()
    resolved = F.when(members_known, F.greatest("_from", "_order_from", "_customer_known", "_product_known"))
    until = F.least("_until", "_order_until")
    dated = F.coalesce(F.col("purchase_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), F.lit(False))
    others = [
        F.when(~dated, F.lit("purchase_date_outside_calendar")),
        F.when(F.col("price").isNull(), F.lit("price_missing")),
    ]
    without_seller = F.struct(
        resolved.alias("_cd"),
        F.least(until, "_seller_known").alias("_next"),
        F.concat_ws(",", F.lit("unknown_seller"), *others).alias("reason"),
    )
    with_seller = F.struct(
        F.when(resolved.isNotNull() & F.col("_seller_known").isNotNull(), F.greatest(resolved, "_seller_known")).alias("_cd"),
        until.alias("_next"),
        F.concat_ws(",", *others).alias("reason"),
    )
    states = F.filter(F.array(without_seller, with_seller), lambda s: s["_cd"] < s["_next"])
    x = x.select("*", F.explode_outer(states).alias("_state")).select("*", "_state.*").drop("_state")
    by_line = Window.partitionBy(*LINE_KEY)
    x = x.withColumn("_load_day", F.min(F.when(F.col("reason") == "", F.col("_cd"))).over(by_line))
    x = x.withColumn("_entered", F.when(F.row_number().over(by_line.orderBy("_cd")) == 1, F.col("_entered")))
    return x.where(F.col("_entered").isNotNull() | _in_quarantine() | (F.col("_cd") == F.col("_load_day")))


def _in_quarantine() -> Column:
    """Whether a state keeps its line in quarantine."""
    return (F.col("reason") != "") & (F.col("_load_day").isNull() | (F.col("_cd") < F.col("_load_day")))


def quarantine_history(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Lines in quarantine after each extract day of a replay, with the reason and the day they loaded.

    ``wh`` is the warehouse into which all days of ``feeds`` were replayed. The replay has
    stored from when until when each line waited with the same reason. Such a spell is
    spread over the extract days that it covers, so no feed is gone through again for it.
    Spells per line are bounded by how often the line and its order were filed.
    """
    days = materialize(extract_days(feeds), "extract-days")
    spells = wh.read(WAITING_SPELLS)
    same_line = (F.col("order_id") == F.col("_order")) & F.col("order_item_id").eqNullSafe(F.col("_item"))
    fact = wh.read("fact_orders").select(
        F.col("order_id").alias("_order"), F.col("order_item_id").alias("_item"), F.to_date("etl_loaded_at").alias("loaded_date")
    )
    loaded = fact.join(spells.select(*LINE_KEY), same_line, "left_semi")  # few lines of the fact have waited
    daily = spells.repartition("order_id").join(loaded, same_line, "left").select(
        F.explode(F.sequence("from_date", F.date_sub("until_date", 1))).alias("extract_date"),
        *LINE_KEY,
        "seller_id",
        "purchase_date",
        "reason",
        "loaded_date",
    )
    filed = F.broadcast(days.withColumnRenamed("file_date", "extract_date"))  # one row per day
    return daily.join(filed, "extract_date", "left_semi")


def _histories(rows: DataFrame, keys: list[str], first: dt.date, final: dt.date, name: str) -> DataFrame:
    """Per order all its payments or reviews in array ``name``, each with the days on which it was the latest."""
    spans = _spans(rows.repartition("order_id"), keys, first, final)
    entry = F.struct(*[c for c in spans.columns if c not in (*keys, "file_date")])
    return spans.groupBy("order_id").agg(F.collect_list(entry).alias(name))


def _values_on(history: str, value: str, day: str) -> Column:
    """A value of each payment or review as of a day, without NULLs."""
    known = F.filter(history, lambda e: (e["_from"] <= F.col(day)) & (F.col(day) < e["_until"]))
    return F.array_compact(F.transform(known, lambda e: e[value]))


def _total(values: Column, dtype: str) -> Column:
    """Sum of an array, NULL for an empty one."""
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast(dtype), lambda total, v: (total + v).cast(dtype)))


def _resolve_lines(staging, first, final, old_fact, dim_date, cust_dim, prod_dim, seller_dim, types_dim, day_table):
    """Load day, fact columns, quarantine rows and waiting spells of the lines not yet loaded."""
    state = _line_states(staging, first, final, old_fact, cust_dim, prod_dim, seller_dim)
    payments = staging["order_payments"].select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "file_date"
    )
    reviews = staging["order_reviews"].select("review_id", "order_id", "review_score", "file_date")
    state = state.join(_histories(payments, ["order_id", "payment_sequential"], first, final, "_payments"), "order_id", "left")
    state = state.join(_histories(reviews, ["order_id", "review_id"], first, final, "_reviews"), "order_id", "left")
    scores = _values_on("_reviews", "review_score", "_load_day")
    state = materialize(
        state.select(
            *LINE_KEY,
            "_entered",
            "_cd",
            "_next",
            "_load_day",
            "reason",
            "seller_id",
            _key_on("_customer_versions", "_load_day").alias("customer_key"),
            _key_on("_product_versions", "_load_day").alias("product_key"),
            "seller_key",
            "purchase_date",
            "delivered_date",
            "price",
            "freight_value",
            _total(_values_on("_payments", "payment_value", "_load_day"), "decimal(20,2)").alias("payment_value"),
            F.array_max(_values_on("_payments", "payment_installments", "_load_day")).alias("payment_installments"),
            F.array_max(_values_on("_payments", "payment_type", "_load_day")).alias("payment_type"),
            F.round(_total(scores, "double") / F.size(scores), 0).cast("smallint").alias("review_score"),
            "delivery_days",
            "order_status",
        ),
        "replay-state",
    )
    waits = [*LINE_KEY, "seller_id", "purchase_date", "reason"]
    ids = F.broadcast(seller_dim.select("seller_key", F.col("seller_id").alias("_known_id")))
    waiting = state.where(_in_quarantine()).join(ids, "seller_key", "left").withColumn("seller_id", F.coalesce("seller_id", "_known_id"))
    quarantined = waiting.select(*waits, F.concat(F.lit(REPLAY_PREFIX), F.date_format("_cd", "yyyyMMdd")).alias("etl_batch_id"))
    spells = waiting.select(*waits, F.col("_cd").alias("from_date"), F.col("_next").alias("until_date"))
    chosen = state.where((F.col("reason") == "") & (F.col("_cd") == F.col("_load_day")))
    types = F.broadcast(types_dim.select("payment_type", "payment_type_key"))
    loaded = role_date_keys(chosen.join(types, "payment_type", "left"), dim_date).select(
        *LINE_KEY,
        "_load_day",
        "customer_key",
        "product_key",
        "seller_key",
        "order_purchase_date_key",
        "order_delivered_date_key",
        "payment_type_key",
        "price",
        "freight_value",
        "payment_value",
        "payment_installments",
        "review_score",
        "delivery_days",
        "order_status",
    )

    # per-day fact counts: loaded that day; lines filed by then but not loaded
    def fact_counts(keyed: DataFrame) -> DataFrame:
        entered = state.where(F.col("_entered").isNotNull()).groupBy(F.col("_entered").alias("day")).agg(F.count(F.lit(1)).alias("_in"))
        ins = keyed.groupBy(F.col("_load_day").alias("day")).agg(F.count(F.lit(1)).alias("ins"))
        daily = day_table.join(entered, "day", "left").join(ins, "day", "left").select(
            "day", F.coalesce("_in", F.lit(0)).alias("_in"), F.coalesce("ins", F.lit(0)).alias("ins")
        )
        upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return daily.select(
            "day", "ins", (F.sum("_in").over(upto) - F.sum("ins").over(upto)).alias("skip")
        )

    return loaded, quarantined, spells, fact_counts


__all__ = ["applied_days", "quarantine_history", "replay_days"]
