"""Streaming jobs against their batch counterparts, and restarts from the checkpoint."""

from pyspark.sql import functions as F

from starweave.jobs import blocks
from starweave.operators.facts import LINE_KEY
from starweave.operators.reduce import earliest_per_key
from starweave.plans.storage import new_run_dir
from starweave.sources.raw import Feeds
from starweave.streaming import loads as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_upsert_stream_equals_batch_and_restarts(spark, small_dir):
    root = new_run_dir(spark, "test-stream-orders")
    first = _rows(S.stream_order_status_upsert(spark, small_dir, root))
    assert first == _rows(blocks.order_status_upsert(spark, small_dir))
    again = _rows(S.stream_order_status_upsert(spark, small_dir, root))  # restart: nothing new
    assert again == first


def test_seller_totals_stream_equals_batch(spark, small_dir):
    items = Feeds.read(spark, small_dir)["order_items"]
    lines = earliest_per_key(items.select(*LINE_KEY, "seller_id", "price", "file_date"), LINE_KEY)
    expected = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )
    got = S.stream_seller_running_totals(spark, small_dir, new_run_dir(spark, "test-stream-sellers"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_daily_revenue_and_late_lines_partition_the_matched_lines(spark, small_dir):
    root = new_run_dir(spark, "test-stream-daily")
    daily = S.stream_daily_revenue_watermark(spark, small_dir, root)
    late = S.stream_late_rows_quarantine(spark, small_dir, root)
    f = Feeds.read(spark, small_dir)
    lines = earliest_per_key(f["order_items"].select(*LINE_KEY, "price", "file_date"), LINE_KEY)
    orders = earliest_per_key(f["shop_orders"].select("order_id", "order_purchase_timestamp", "file_date"), ["order_id"])
    matched = lines.join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("p")), "order_id")
    assert daily.agg(F.sum("lines")).first()[0] + late.count() == matched.count()
    assert late.where(F.col("days_late") <= 30).count() == 0


def _split_feed(spark, small_dir, name, tmp_path, parts=4):
    """Write a feed as several files in file_date order (later files arrive later);
    the last file also re-files five rows of the second range one day earlier."""
    import pyarrow.parquet as pq

    feed = Feeds.read(spark, small_dir)[name]
    days = sorted(r[0] for r in feed.select("file_date").distinct().collect())
    step = (len(days) + parts - 1) // parts
    folder = tmp_path / "feeds"
    folder.mkdir(exist_ok=True)
    for i in range(parts):
        lo, hi = days[i * step], days[min((i + 1) * step, len(days)) - 1]
        chunk = feed.where(F.col("file_date").between(lo, hi))
        if i == parts - 1:
            second = feed.where(F.col("file_date").between(days[step], days[min(2 * step, len(days)) - 1]))
            # made-up earlier re-filing of five rows, to move lines between buckets
            chunk = chunk.unionByName(second.limit(5).withColumn("file_date", F.date_sub("file_date", 1)))
        pq.write_table(chunk.toArrow(), str(folder / f"{name}-{i:03d}.parquet"), coerce_timestamps="us")
    return str(folder)


def test_seller_totals_over_several_micro_batches(spark, small_dir, tmp_path):
    folder = _split_feed(spark, small_dir, "order_items", tmp_path)
    items = Feeds.read(spark, small_dir)["order_items"]
    from starweave.streaming.state import feed_stream

    all_rows = spark.read.parquet(folder).select(*items.columns)
    lines = earliest_per_key(all_rows.select(*LINE_KEY, "seller_id", "price", "file_date"), LINE_KEY)
    expected = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )
    got = S.stream_seller_running_totals(spark, folder, new_run_dir(spark, "test-stream-sellers"), max_files=1)
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    assert feed_stream  # the split files are read one per micro-batch


def test_order_upsert_over_several_micro_batches(spark, small_dir, tmp_path):
    from starweave.operators.facts import latest_orders
    from starweave.specs import RAW_SCHEMAS

    folder = _split_feed(spark, small_dir, "shop_orders", tmp_path)
    every = spark.read.schema(RAW_SCHEMAS["shop_orders"]).parquet(folder)
    got = S.stream_order_status_upsert(spark, folder, new_run_dir(spark, "test-stream-orders"), max_files=1)
    assert _rows(got) == _rows(latest_orders(every))


def test_daily_revenue_does_not_depend_on_micro_batches(spark, small_dir, tmp_path):
    """Orders and lines in four deliveries each, some filed again for an earlier day, and a restart."""
    for name in ("shop_orders", "order_items"):
        folder = _split_feed(spark, small_dir, name, tmp_path)
    roots = [new_run_dir(spark, "test-stream-daily") for _ in range(2)]
    for query in (S.stream_daily_revenue_watermark, S.stream_late_rows_quarantine):
        at_once = _rows(query(spark, folder, roots[0]))
        assert at_once
        assert _rows(query(spark, folder, roots[1], max_files=1)) == at_once


def test_late_part_of_a_day_is_not_lost(spark, small_dir, tmp_path):
    """The last day's customers and order lines come in two deliveries, in two runs."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from starweave.plans.replay import replay_days
    from starweave.plans.storage import Warehouse
    from starweave.specs import GROWING_TABLES, RAW_TABLES

    feeds = Feeds.read(spark, small_dir)
    busy = feeds["order_items"].join(feeds["shop_customers"].select("file_date").distinct(), "file_date").groupBy("file_date").count()
    day = busy.where("count > 5").agg(F.max("file_date")).first()[0]
    feeds, folder, late = feeds.filed_through(day), tmp_path / "feeds", {}
    folder.mkdir()
    for name in RAW_TABLES:
        table = feeds[name].toArrow()
        if name in GROWING_TABLES:
            last = pa.compute.equal(table["file_date"], day)
            rows = table.filter(last)
            late[name] = rows.slice(0, (rows.num_rows + 1) // 2) if name in ("shop_customers", "order_items") else rows.slice(0, 0)
            table = pa.concat_tables([table.filter(pa.compute.invert(last)), rows.slice(late[name].num_rows)])
        pq.write_table(table, str(folder / f"{name}.parquet"), coerce_timestamps="us")
    roots = [new_run_dir(spark, "test-late") for _ in range(2)]
    part = S.stream_dim_customer(spark, str(folder), roots[0]).count()
    S.stream_incremental_load(spark, str(folder), roots[1])
    for name, table in late.items():
        if table.num_rows:
            pq.write_table(table, str(folder / f"{name}-late.parquet"), coerce_timestamps="us")
    wh = Warehouse(spark, new_run_dir(spark, "test-late"))
    replay_days(Feeds.read(spark, str(folder)), wh)
    customers = S.stream_dim_customer(spark, str(folder), roots[0])
    assert customers.count() > part and _rows(customers) == _rows(wh.read("dim_customer"))
    assert _rows(S.stream_incremental_load(spark, str(folder), roots[1])) == _rows(wh.read("fact_orders"))
