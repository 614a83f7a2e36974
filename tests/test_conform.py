import datetime as dt

from starweave.operators.conform import conform

T0 = dt.datetime(2019, 2, 1)


def test_defaults_explicit_nulls_and_rejects(spark):
    # made-up returns rows for the test
    rows = spark.createDataFrame(
        [(1, "o1", 5, 7, None, "10.00", 4, None), (2, "o2", 5, 7, None, "123456789.00", 4, "x"), (3, "o3", None, None, None, "1.00", None, None)],
        "return_key long, order_id string, customer_key int, product_key int, cancel_date_key int, original_price string, review_score int, cancellation_reason string",
    )
    ok, rejected = conform(rows.drop("cancellation_reason"), "fact_returns", T0)
    assert ok.count() == 2 and rejected.count() == 1
    assert {r.cancellation_reason for r in ok.collect()} == {"customer_request"}
    assert {r.etl_loaded_at for r in ok.collect()} == {T0}
    ok2, _ = conform(rows, "fact_returns", T0)
    assert {r.order_id: r.cancellation_reason for r in ok2.collect()} == {"o1": None, "o3": None}


def test_create_star_schema_is_repeatable(spark):
    from starweave.plans.storage import Warehouse, create_star_schema, new_run_dir
    from starweave.specs import WAREHOUSE_SPECS

    wh = Warehouse(spark, new_run_dir(spark, "test-schema"))
    assert sorted(create_star_schema(wh)) == sorted(WAREHOUSE_SPECS)
    assert create_star_schema(wh) == []
    assert wh.read("dim_customer").columns == [c.name for c in WAREHOUSE_SPECS["dim_customer"]]
    assert wh.read("fact_orders").count() == 0


def test_values_that_a_cast_would_round_are_rejected(spark):
    import datetime as dt

    from starweave.operators.conform import conform

    rows = spark.createDataFrame([("a", "10.00"), ("b", "10.005"), ("c", None)], "order_id string, original_price string")
    ok, rejected = conform(rows, "fact_returns", dt.datetime(2019, 2, 1))
    assert {r.order_id for r in ok.collect()} == {"a", "c"} and [r.order_id for r in rejected.collect()] == ["b"]
