"""Plan checks: the jobs stay inside the JVM (no Python UDF evaluation), push
filters and column pruning into the Parquet scans, and never run a window over
the whole of a large table in one partition."""

import re

import pytest

from starweave.jobs import blocks, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "fact_extract": blocks.fact_extract,
    "payment_rollup": blocks.payment_rollup,
    "monthly_revenue": reports.monthly_revenue,
    "state_revenue": reports.state_revenue,
    "seller_revenue": reports.seller_revenue,
    "check_foreign_key": blocks.check_foreign_key,
    "raw_table_profile": blocks.raw_table_profile,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    # the review rollup must not read the long free-text columns
    df = blocks.review_rollup(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert read
    assert all("review_comment_message" not in r and "review_score" in r for r in read)


def test_filter_reaches_the_scan(spark, small_dir):
    import datetime as dt

    from starweave.sources.raw import Feeds

    f = Feeds.read(spark, small_dir).filed_through(dt.date(2017, 1, 1))
    text = f["order_items"].select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date" in text


def test_no_unpartitioned_window_over_the_fact(spark, small_dir):
    for job in (reports.monthly_revenue, reports.category_revenue_top20, blocks.fact_extract):
        plan = _plan(job(spark, small_dir))
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert m.group(1).strip(), "window without a partition key"
