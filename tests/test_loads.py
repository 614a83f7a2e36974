"""Laws of the loads on the smallest tables: reconciliation, Type 2 invariants,
replay in pieces equal to one replay, idempotent and ordered incremental loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.columns import batch_label, midnight
from starweave.jobs import blocks, reports
from starweave.operators.facts import LINE_KEY
from starweave.operators.scd2 import scd2_merge
from starweave.plans.load import LoadRejected, incremental_load, warehouse_load
from starweave.plans.replay import replay_days
from starweave.plans.storage import Warehouse, new_run_dir
from starweave.sources.raw import Feeds, extract_days


def test_reconciliation_law(spark, small_dir):
    r = blocks.load_reconciliation(spark, small_dir).first()
    assert r.extracted_lines == r.loaded_lines + r.dropped_lines + r.quarantined_lines
    parts = [v for v in (r.loaded_revenue, r.dropped_revenue, r.quarantined_revenue) if v is not None]
    assert r.extracted_revenue == sum(parts)
    assert r.loaded_lines == blocks.build_fact_orders(spark, small_dir).count()


def test_type2_invariants_hold(spark, small_dir):
    rows = blocks.scd2_invariants_check(spark, small_dir).collect()
    assert len(rows) == 8
    assert all(r.violations == 0 for r in rows)


def test_once_per_order_never_exceeds_per_line(spark, small_dir):
    per_line = {(r.year, r.month_num): r.total_payment_collected for r in reports.monthly_revenue(spark, small_dir).collect()}
    once = reports.monthly_revenue_once_per_order(spark, small_dir).collect()
    assert once
    for r in once:
        if r.total_payment_collected is not None:
            assert r.total_payment_collected <= per_line[(r.year, r.month_num)]


def test_reports_are_ordered(spark, small_dir):
    months = [(r.year, r.month_num) for r in reports.monthly_revenue(spark, small_dir).collect()]
    assert months == sorted(months)
    rev = [r.revenue for r in reports.state_revenue(spark, small_dir).collect()]
    assert rev == sorted(rev, reverse=True)
    days = [r.day_of_week for r in reports.weekday_revenue(spark, small_dir).collect()]
    assert days == sorted(days)


def _facts(wh):
    return sorted(tuple(r) for r in wh.read("fact_orders").collect())


def _dim(wh, table):
    return sorted(tuple(r) for r in wh.read(table).collect())


def _audit(wh):
    cols = ["batch_id", "table_name", "rows_inserted", "rows_updated", "rows_skipped", "status", "run_at"]
    return sorted(tuple(r) for r in wh.read("etl_audit_log").select(*cols).collect())


def test_replay_in_two_runs_equals_one(spark, small_dir):
    f = Feeds.read(spark, small_dir)
    days = sorted(r[0] for r in extract_days(f).collect())
    mid = days[len(days) // 2]
    one = Warehouse(spark, new_run_dir(spark, "test-replay"))
    applied = replay_days(f, one)
    assert applied == days
    two = Warehouse(spark, new_run_dir(spark, "test-replay"))
    first = replay_days(f, two, through=mid)
    rest = replay_days(f, two)
    assert first + rest == days
    assert replay_days(f, two) == []  # nothing applied twice
    assert _facts(one) == _facts(two)
    assert _dim(one, "dim_customer") == _dim(two, "dim_customer")
    assert _audit(one) == _audit(two)
    # the replay's dimensions equal the full build's
    assert _dim(one, "dim_customer") == sorted(tuple(r) for r in blocks.build_dim_customer(spark, small_dir).collect())
    assert _dim(one, "dim_product") == sorted(tuple(r) for r in blocks.build_dim_product(spark, small_dir).collect())
    # every loaded line's batch is the first day it could load, never before it arrived
    facts = one.read("fact_orders")
    first_seen = f["order_items"].groupBy("order_id", "order_item_id").agg(F.min("file_date").alias("arrived"))
    late = facts.join(first_seen, ["order_id", "order_item_id"]).where(
        F.to_date("etl_loaded_at") < F.col("arrived")
    )
    assert late.count() == 0


def test_incremental_load_is_idempotent_and_ordered(spark, small_dir):
    f = Feeds.read(spark, small_dir)
    days = sorted(r[0] for r in extract_days(f).collect())
    last = days[-1]
    wh = Warehouse(spark, new_run_dir(spark, "test-incremental"))
    warehouse_load(f.filed_before(last), wh, "batch_full", dt.datetime(2019, 2, 1))
    first = incremental_load(f, wh, last, batch_label(last), midnight(last)).collect()
    facts = wh.read("fact_orders").count()
    dims = wh.read("dim_customer").count()
    again = incremental_load(f, wh, last, batch_label(last), midnight(last)).collect()
    assert again == first
    other = incremental_load(f, wh, last, "batch_again", midnight(last)).collect()
    assert all(r.rows_inserted == 0 and r.rows_updated == 0 for r in other)
    assert wh.read("fact_orders").count() == facts
    assert wh.read("dim_customer").count() == dims
    with pytest.raises(LoadRejected):
        incremental_load(f, wh, days[0], "batch_old", midnight(days[0]))


def test_replay_restart_after_interrupted_run(spark, small_dir, monkeypatch):
    import starweave.plans.replay as replay_module

    f = Feeds.read(spark, small_dir)
    days = sorted(r[0] for r in extract_days(f).collect())
    mid = days[len(days) // 3]
    clean = Warehouse(spark, new_run_dir(spark, "test-restart"))
    replay_days(f, clean)

    wh = Warehouse(spark, new_run_dir(spark, "test-restart"))
    replay_days(f, wh, through=mid)
    real_append = replay_module.append_audit

    def crash(*args, **kwargs):
        raise RuntimeError("executor lost before the audit rows were written")

    monkeypatch.setattr(replay_module, "append_audit", crash)
    with pytest.raises(RuntimeError):
        replay_days(f, wh)  # tables written, audit (the commit point) never appended
    monkeypatch.setattr(replay_module, "append_audit", real_append)
    replay_days(f, wh)  # resumes after the last audited day
    assert _facts(wh) == _facts(clean)
    assert _audit(wh) == _audit(clean)


def test_replay_rejects_days_older_than_a_full_load(spark, small_dir):
    f = Feeds.read(spark, small_dir)
    wh = Warehouse(spark, new_run_dir(spark, "test-reject"))
    warehouse_load(f, wh, "batch_full", dt.datetime(2019, 2, 1))
    with pytest.raises(LoadRejected):
        replay_days(f, wh)


class Killed(BaseException):
    """Ends a load as a lost process would: nothing after it runs."""


def _failing(monkeypatch, module, name, error):
    """Make a function fail once."""
    real, calls = getattr(module, name), []

    def fail(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise error
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, fail)


@pytest.mark.parametrize("one_day", [False, True])
def test_load_stopped_at_every_step_reports_the_counts_of_a_clean_load(spark, small_dir, monkeypatch, one_day):
    import starweave.plans.load as load_module

    f = Feeds.read(spark, small_dir)
    at, last = dt.datetime(2019, 2, 1), sorted(r[0] for r in extract_days(f).collect())[-1]

    def load(wh):
        return incremental_load(f, wh, last, "batch_last", at) if one_day else warehouse_load(f, wh, "batch_full", at)

    clean, wh = (Warehouse(spark, new_run_dir(spark, "test-retry")) for _ in range(2))
    for w in (clean, wh) if one_day else ():
        warehouse_load(f.filed_before(last), w, "batch_first", at)
    expected = sorted(tuple(r) for r in load(clean).collect())

    message = "lost " * 200
    steps = ["build_dim_payment_type", "build_dim_seller", "build_dim_customer", "build_dim_product", "fact_rows"]
    for step in steps if one_day else ["build_dim_date", *steps]:
        _failing(monkeypatch, load_module, step, RuntimeError(message))
        with pytest.raises(RuntimeError):
            load(wh)
    for step in ("keep_waiting", "append_audit"):
        _failing(monkeypatch, load_module, step, Killed())
        with pytest.raises(Killed):
            load(wh)
    assert sorted(tuple(r) for r in load(wh).collect()) == expected
    assert _facts(wh) == _facts(clean) and _dim(wh, "dim_customer") == _dim(clean, "dim_customer")
    assert {r.notes for r in wh.read("etl_audit_log").where("status = 'failed'").collect()} == {message}


def test_killed_load_leaves_nothing_that_later_loads_see(spark, small_dir, monkeypatch):
    import starweave.plans.load as load_module

    f = Feeds.read(spark, small_dir)
    days = sorted(r[0] for r in extract_days(f).collect())
    wh = Warehouse(spark, new_run_dir(spark, "test-killed"))
    warehouse_load(f.filed_before(days[-2]), wh, "batch_full", dt.datetime(2019, 2, 1))
    before = _dim(wh, "dim_customer")
    _failing(monkeypatch, load_module, "append_audit", Killed())
    with pytest.raises(Killed):
        incremental_load(f, wh, days[-1], "batch_late", midnight(days[-1]))
    assert _dim(wh, "dim_customer") == before
    incremental_load(f, wh, days[-2], "batch_early", midnight(days[-2]))  # an earlier day is still welcome


def test_waiting_rows_stand_for_all_history(spark, small_dir, monkeypatch):
    """Days loaded from waiting rows give what whole feeds give, also when an order grows or is sent again."""
    import starweave.plans.load as load_module

    f = Feeds.read(spark, small_dir)
    days = sorted(r[0] for r in extract_days(f).collect())
    start, steps = days[len(days) // 2], days[len(days) // 2 :: len(days) // 7][:3]
    # made-up further lines of orders loaded before, filed on the second day loaded
    more = f["order_items"].where(F.col("file_date") < F.lit(start)).orderBy("order_id", "order_item_id", "file_date").limit(40)
    more = more.withColumn("order_item_id", (F.col("order_item_id") + 50).cast("smallint")).withColumn("file_date", F.lit(steps[1]))
    f = f.replace(order_items=f["order_items"].unionByName(more))

    def run():
        wh = Warehouse(spark, new_run_dir(spark, "test-waiting"))
        warehouse_load(f.filed_before(start), wh, "batch_full", dt.datetime(2019, 2, 1))
        for day in steps:
            incremental_load(f, wh, day, batch_label(day), midnight(day))
        return wh

    stored = run()
    monkeypatch.setattr(load_module, "covered_through", lambda wh: None)
    whole = run()
    assert _facts(stored) == _facts(whole) and _audit(stored) == _audit(whole)
    assert stored.read("fact_orders").where("order_item_id > 50").count() > 0
    open_lines = f.filed_through(steps[-1])["order_items"].select(*LINE_KEY).distinct().join(stored.read("fact_orders"), LINE_KEY, "left_anti")
    assert stored.read("waiting_order_items").count() == open_lines.count()


@pytest.mark.parametrize("most_parts", [1, 50])
def test_one_day_loads_write_only_versions_that_can_change(spark, monkeypatch, most_parts):
    monkeypatch.setattr(Warehouse.read_open, "__defaults__", (most_parts,))
    day = lambda n: dt.date(2018, 1, n)
    # made-up customers: one moves every day, one moves twice in one file, two never do
    rows = [("stays", "Recife", day(1)), ("stays", "Recife", day(3)), ("late", "Natal", day(4))]
    rows += [("moves", f"Town {n}", day(n)) for n in range(1, 6)] + [("twice", c, day(2)) for c in ("Belo", "Campos")]
    batch = spark.createDataFrame(rows, "customer_id string, city string, file_date date")
    merge = lambda old, found: scd2_merge(old, found, "customer_id", "customer_key", ["city"]).dimension
    wh = Warehouse(spark, new_run_dir(spark, "test-versions"))
    written = []
    for n in range(1, 6):
        old, scattered = wh.read_open("dim_customer") if wh.has("dim_customer") else (None, False)
        final = None if scattered else ~F.col("is_current")
        written.append(wh.write_snapshot("dim_customer", merge(old, batch.where(F.col("file_date") == day(n))), final=final)[0].count())
    assert _dim(wh, "dim_customer") == sorted(tuple(r) for r in merge(None, batch).collect())
    if most_parts == 50:
        # each day: the current versions and those closed that day
        assert written == [2, 5, 4, 5, 5]
        assert wh.read_open("dim_customer")[0].where("not is_current").isEmpty()


def test_an_empty_dimension_keeps_its_columns(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-versions"))
    wh.write_snapshot("dim_customer", spark.createDataFrame([], "customer_key int, is_current boolean"), final=~F.col("is_current"))
    assert wh.read("dim_customer").columns == ["customer_key", "is_current"] and wh.read("dim_customer").isEmpty()


def test_members_absent_from_a_batch_stay(spark):
    from starweave.operators.dimensions import build_dim_payment_type

    payments = lambda *types: spark.createDataFrame([(t,) for t in types], "payment_type string")
    old = build_dim_payment_type(payments("boleto", "voucher")).dimension.drop("is_new")
    new = build_dim_payment_type(payments("voucher", "credit_card"), old).dimension
    assert {r.payment_type: r.payment_type_key for r in new.collect()} == {"boleto": 1, "voucher": 2, "credit_card": 3}
