"""Streaming loads: the feeds read as streams, each micro-batch merged into
tables through ``foreachBatch``.

Every job processes what is available (``trigger(availableNow=True)``) with its
progress in a checkpoint folder, so running it again after a stop resumes where
it left off; every write is keyed by the micro-batch epoch, so a redelivered
micro-batch changes nothing. Extract days are applied only once they are
complete: when every feed has delivered a later day, or the input is exhausted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.dimensions import build_dim_customer
from starweave.operators.facts import LINE_KEY
from starweave.operators.reduce import earliest_per_key, latest_per_key
from starweave.plans.replay import applied_days, replay_days
from starweave.plans.storage import Warehouse, list_dirs, make_dir, new_run_dir
from starweave.sources.raw import Feeds, read_raw
from starweave.specs import GROWING_TABLES, RAW_SCHEMAS
from starweave.streaming.state import (
    EpochAppend,
    EpochState,
    feed_stream,
    rows_of,
    run_available,
    tagged_feed_stream,
)

# A line counts for its purchase day only if it arrives at most this many days later.
LATENESS_DAYS = 30


# --- current orders -------------------------------------------------------------------


def stream_order_status_upsert(
    spark: SparkSession, raw_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep each order's latest extracted row from the order feed read as a stream.

    The stream's state is the latest row per order, so out-of-order arrival cannot roll a
    status back. A micro-batch writes the orders it touched; the table is the latest of
    what was written per order.
    """
    root = root or new_run_dir(spark, "stream-orders")
    written = EpochAppend(spark, f"{root}/current_orders")
    orders = latest_per_key(feed_stream(spark, raw_dir, "shop_orders", max_files), ["order_id"])
    run_available(orders, lambda batch, epoch: written.write(epoch, batch), f"{root}/_checkpoint", "update")
    return latest_per_key(written.rows(RAW_SCHEMAS["shop_orders"]).drop("epoch"), ["order_id"])


# --- seller running totals ---------------------------------------------------------------


def stream_seller_running_totals(
    spark: SparkSession, raw_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running line counts and revenue per seller, each line counted once.

    The stream's state is the earliest row per line. A micro-batch writes the lines it
    touched, and totals are summed over the earliest of what was written per line. The
    sums are partial before the shuffle, so a seller with a tenth of all lines is no hot spot.
    """
    root = root or new_run_dir(spark, "stream-sellers")
    written = EpochAppend(spark, f"{root}/lines")
    feed = feed_stream(spark, raw_dir, "order_items", max_files).select(*LINE_KEY, "seller_id", "price", "file_date")
    run_available(earliest_per_key(feed, LINE_KEY), lambda batch, epoch: written.write(epoch, batch), f"{root}/_checkpoint", "update")
    return earliest_per_key(written.rows(feed.schema).drop("epoch"), LINE_KEY).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )


# --- daily revenue with a lateness limit ------------------------------------------------------


DATED_LINES = "order_id string, order_item_id smallint, price decimal(10,2), purchase_date date, arrival_date date, days_late int, epoch int, late boolean"


def _orders_with_lines(events: DataFrame) -> DataFrame:
    """Per order of the tagged feeds its earliest row's purchase day and all arrivals of its lines."""
    order, line = F.col("shop_orders"), F.col("order_items")
    first = F.min(F.when(order.isNotNull(), F.struct(order["file_date"], order["order_purchase_timestamp"].alias("purchased"))))
    arrivals = F.collect_set(F.when(line.isNotNull(), F.struct(line["order_item_id"], line["file_date"].alias("arrival_date"), line["price"])))
    keyed = events.withColumn("order_id", F.coalesce(order["order_id"], line["order_id"])).where("order_id is not null")
    orders = keyed.groupBy("order_id").agg(first.alias("first"), arrivals.alias("arrivals"))
    return orders.where("first is not null").select("order_id", F.to_date("first.purchased").alias("purchase_date"), "arrivals")


def _dated_lines(spark: SparkSession, raw_dir: str, root: str, max_files: int | None) -> DataFrame:
    """Each line whose order is known, with its purchase day and how late it arrived.

    The stream's state is, per order, its earliest row and the arrivals of its lines: a
    later row can still need them, however old the order. A micro-batch writes all lines
    of the orders it touched, late ones in a partition of their own. What it wrote last for
    an order holds, so results do not depend on how the input was cut into micro-batches.
    """
    written = EpochAppend(spark, f"{root}/dated_lines")

    def write(orders: DataFrame, epoch: int) -> None:
        arrivals = orders.select("order_id", "purchase_date", F.explode("arrivals").alias("line")).select("order_id", "purchase_date", "line.*")
        lines = earliest_per_key(arrivals, LINE_KEY, "arrival_date")
        lines = lines.withColumn("days_late", F.datediff("arrival_date", "purchase_date"))
        written.write(epoch, lines.withColumn("late", F.col("days_late") > LATENESS_DAYS), "late")

    events = tagged_feed_stream(spark, raw_dir, ["shop_orders", "order_items"], max_files)
    run_available(_orders_with_lines(events), write, f"{root}/_checkpoint", "update")
    return latest_per_key(written.rows(DATED_LINES), LINE_KEY, "epoch")


def stream_daily_revenue_watermark(spark: SparkSession, raw_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily line revenue by purchase day, lines beyond the lateness limit left out."""
    lines = _dated_lines(spark, raw_dir, root or new_run_dir(spark, "stream-daily"), max_files)
    return lines.where("not late").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )


def stream_late_rows_quarantine(spark: SparkSession, raw_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The order lines that arrived beyond the lateness limit."""
    lines = _dated_lines(spark, raw_dir, root or new_run_dir(spark, "stream-daily"), max_files)
    return lines.where("late").select(*LINE_KEY, "purchase_date", "arrival_date", "days_late")


# --- staging, dimension and warehouse streams ----------------------------------------------------


def _stage_batch(batch: DataFrame, epoch: int, staged: dict[str, EpochAppend], names) -> None:
    for name in names:
        rows = rows_of(batch, name).select(
            "*",
            F.concat(F.lit("batch_"), F.date_format("file_date", "yyyyMMdd")).alias("etl_batch_id"),
            F.col("file_date").cast("timestamp_ntz").alias("etl_loaded_at"),
        )
        staged[name].write(epoch, rows)


def _staged_feeds(spark: SparkSession, raw_dir: str, staged: dict[str, EpochAppend]) -> Feeds:
    tables = {}
    for name, table in staged.items():
        df = table.read()
        tables[name] = (
            df.select(*RAW_SCHEMAS[name].fieldNames()) if df is not None else spark.createDataFrame([], RAW_SCHEMAS[name])
        )
    tables["geolocation"] = read_raw(spark, raw_dir, "geolocation")
    tables["category_translation"] = read_raw(spark, raw_dir, "category_translation")
    return Feeds(tables)


def stream_stage_extracts(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Stage the growing feeds as they arrive, with lineage taken from each row's file day."""
    root = root or new_run_dir(spark, "stream-stage")
    staged = {n: EpochAppend(spark, f"{root}/staging/{n}") for n in GROWING_TABLES}
    stream = tagged_feed_stream(spark, raw_dir, GROWING_TABLES)
    run_available(stream, lambda b, e: _stage_batch(b, e, staged, GROWING_TABLES), f"{root}/_checkpoint")
    counts = []
    for name, table in staged.items():
        df = table.read()
        if df is not None:
            counts.append(df.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_staged")).select(
                F.lit(name).alias("table_name"), "file_date", "rows_staged"
            ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _complete_through(staged: dict[str, EpochAppend]) -> dt.date | None:
    """The last extract day that every feed has gone beyond, None while a feed has no rows."""
    newest = []
    for table in staged.values():
        rows = table.read()
        newest.append(rows.agg(F.max("file_date")).first()[0] if rows is not None else None)
    return None if None in newest else min(newest) - dt.timedelta(days=1)


class Attempts:
    """Numbered folders under ``path`` for a result that may have to be built anew.

    Days are applied in order and never again. If rows of a day arrive after that day was
    applied, the result goes on in the next folder, from the first day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> str:
        """The newest folder's path; a folder is begun by an empty ``_begun`` folder in it."""
        return f"{self.path}/{max(list_dirs(self.spark, self.path), default='a000000')}"

    def start_next(self) -> None:
        number = int(self.current().rpartition("/a")[2]) + 1
        make_dir(self.spark, f"{self.path}/a{number:06d}/_begun")


def _stage_and_check(batch: DataFrame, epoch: int, staged: dict[str, EpochAppend], attempts: Attempts, applied: dt.date | None) -> None:
    """Stage a micro-batch, starting anew if it has rows of a day already applied.

    A micro-batch delivered again after it was staged has been checked before.
    """
    if applied is not None and not any(t.has(epoch) for t in staged.values()):
        if not batch.where(F.col("file_date") <= F.lit(applied)).isEmpty():
            attempts.start_next()
    _stage_batch(batch, epoch, staged, staged)


def stream_dim_customer(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the Type 2 customer dimension from the customer feed read as a stream.

    Each micro-batch stages its rows; days that the feed has gone beyond are merged in
    ascending order, and each merge writes a new snapshot of the dimension. At the end of
    the input its last day is merged too. Should more rows of a merged day arrive in a
    later run, the dimension is built again from all staged rows, so none are lost.
    """
    root = root or new_run_dir(spark, "stream-customers")
    staged = {"shop_customers": EpochAppend(spark, f"{root}/staging/shop_customers")}
    attempts = Attempts(spark, f"{root}/dim_customer")
    geo = read_raw(spark, raw_dir, "geolocation")

    def newest_version() -> dt.date | None:
        dim = EpochState(spark, attempts.current()).latest()
        return dim.agg(F.max("effective_date")).first()[0] if dim is not None else None

    def apply_through(last: dt.date | None) -> None:
        rows = staged["shop_customers"].read()
        if rows is None:
            return
        dims, done = EpochState(spark, attempts.current()), newest_version()
        todo = rows.select(*RAW_SCHEMAS["shop_customers"].fieldNames())
        if done is not None:
            todo = todo.where(F.col("file_date") > F.lit(done))
        if last is not None:
            todo = todo.where(F.col("file_date") <= F.lit(last))
        if not todo.isEmpty():
            dims.write_next(build_dim_customer(todo, geo, dims.latest()).dimension)

    def merge(batch: DataFrame, epoch: int) -> None:
        _stage_and_check(batch, epoch, staged, attempts, newest_version())
        complete = _complete_through(staged)
        if complete is not None:
            apply_through(complete)

    stream = tagged_feed_stream(spark, raw_dir, ["shop_customers"])
    run_available(stream, merge, f"{root}/_checkpoint")
    apply_through(None)
    return EpochState(spark, attempts.current()).latest()


def stream_incremental_load(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Run the incremental load over the growing feeds read as one stream.

    Each micro-batch stages its rows; every extract day that all feeds have gone beyond
    and that is not yet audited is applied, in ascending order, as its own load with its
    own audit rows. Once the input is exhausted the remaining days are applied too. Should
    more rows of an applied day arrive in a later run, a new warehouse is loaded from all
    staged rows, so none are lost. Returns the fact table.
    """
    root = root or new_run_dir(spark, "stream-load")
    staged = {n: EpochAppend(spark, f"{root}/staging/{n}") for n in GROWING_TABLES}
    attempts = Attempts(spark, f"{root}/warehouse")

    def merge(batch: DataFrame, epoch: int) -> None:
        days = applied_days(Warehouse(spark, attempts.current()))
        _stage_and_check(batch, epoch, staged, attempts, days[-1] if days else None)
        complete = _complete_through(staged)
        if complete is not None:
            replay_days(_staged_feeds(spark, raw_dir, staged), Warehouse(spark, attempts.current()), through=complete)

    stream = tagged_feed_stream(spark, raw_dir, GROWING_TABLES)
    run_available(stream, merge, f"{root}/_checkpoint")
    wh = Warehouse(spark, attempts.current())
    replay_days(_staged_feeds(spark, raw_dir, staged), wh)
    return wh.read("fact_orders")
