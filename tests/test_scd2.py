import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.operators.keys import assign_keys, new_member_keys
from starweave.operators.scd2 import as_of, scd2_merge

D = dt.date
SCHEMA = "id string, file_date date, city string"


def merge(spark, rows, dim=None):
    batch = spark.createDataFrame(rows, SCHEMA)
    return scd2_merge(dim, batch, "id", "key", ["city"])


def versions(res):
    rows = [(r.id, r.city, r.effective_date, r.expiry_date, r.is_current) for r in res.dimension.collect()]
    return sorted(rows, key=lambda v: (v[0], v[1] or "", v[2]))


def test_change_back_makes_three_versions(spark):
    res = merge(spark, [("a", D(2018, 1, 1), "x"), ("a", D(2018, 1, 2), "y"), ("a", D(2018, 1, 3), "x")])
    assert versions(res) == [
        ("a", "x", D(2018, 1, 1), D(2018, 1, 1), False),
        ("a", "x", D(2018, 1, 3), D(9999, 12, 31), True),
        ("a", "y", D(2018, 1, 2), D(2018, 1, 2), False),
    ]


def test_unchanged_rows_and_null_as_empty(spark):
    res = merge(spark, [("a", D(2018, 1, 1), None), ("a", D(2018, 1, 2), ""), ("b", D(2018, 1, 1), "z")])
    v = versions(res)
    assert len(v) == 2 and all(x[4] for x in v)
    assert sum(1 for r in res.outcomes.collect() if not r.started) == 1


def test_absent_key_stays_current_and_merge_by_day(spark):
    first = merge(spark, [("a", D(2018, 1, 1), "x"), ("b", D(2018, 1, 1), "y")])
    dim = first.dimension.cache()
    second = merge(spark, [("a", D(2018, 2, 1), "q")], dim)
    v = versions(second)
    assert ("b", "y", D(2018, 1, 1), D(9999, 12, 31), True) in v
    assert ("a", "x", D(2018, 1, 1), D(2018, 1, 31), False) in v
    keys = {r.id + r.city: r.key for r in second.dimension.collect()}
    old = {r.id + r.city: r.key for r in dim.collect()}
    assert all(keys[k] == old[k] for k in old)  # existing keys never change


def test_two_changes_one_day_inverted_range(spark):
    batch = spark.createDataFrame(
        [("a", D(2018, 1, 1), "x", 1), ("a", D(2018, 1, 5), "y", 1), ("a", D(2018, 1, 5), "z", 2)],
        "id string, file_date date, city string, seq int",
    )
    res = scd2_merge(None, batch, "id", "key", ["city"], sequence="seq")
    v = {r.city: (r.effective_date, r.expiry_date, r.is_current) for r in res.dimension.collect()}
    assert v["y"] == (D(2018, 1, 5), D(2018, 1, 4), False)
    assert v["z"] == (D(2018, 1, 5), D(9999, 12, 31), True)
    assert as_of(res.dimension, D(2018, 1, 5)).count() == 1


def brute_force(rows):
    """Row-at-a-time model of the four rules."""
    current, out = {}, []
    for key, day, city in sorted(rows, key=lambda r: (r[1], r[0], r[2] or "")):
        h = city or ""
        cur = current.get(key)
        if cur is not None and cur["h"] == h:
            continue
        if cur is not None:
            cur["exp"] = day - dt.timedelta(days=1)
            cur["cur"] = False
        new = {"id": key, "city": h, "eff": day, "exp": D(9999, 12, 31), "cur": True, "h": h}
        out.append(new)
        current[key] = new
    return sorted((v["id"], v["city"], v["eff"], v["exp"], v["cur"]) for v in out)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6), st.sampled_from(["x", "y", None, ""])),
    min_size=1,
    max_size=12,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_matches_row_at_a_time_model(spark, rows):
    data = [(k, D(2018, 1, 1) + dt.timedelta(days=d), c) for k, d, c in rows]
    res = merge(spark, data)
    got = sorted((i, c or "", e, x, cur) for i, c, e, x, cur in versions(res))
    assert got == brute_force(data)
    # split into two merges at a random day: same versions
    cut = D(2018, 1, 1) + dt.timedelta(days=random.Random(len(rows)).randint(0, 6))
    before = [r for r in data if r[1] < cut]
    after = [r for r in data if r[1] >= cut]
    if before and after:
        dim = merge(spark, before).dimension.cache()
        two = merge(spark, after, dim)
        assert sorted((i, c or "", e, x, cur) for i, c, e, x, cur in versions(two)) == got


def test_assign_keys_independent_of_partitioning(spark):
    df = spark.range(0, 500).selectExpr("cast(id * 7 % 500 as string) as k")
    a = {r.k: r.key for r in assign_keys(df.repartition(7), ["k"], "key").collect()}
    b = {r.k: r.key for r in assign_keys(df.repartition(2), ["k"], "key", 0).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 501))
    assert [a[k] for k in sorted(a)] == list(range(1, 501))


def test_new_member_keys_follow_existing_maximum(spark):
    existing = spark.createDataFrame([("x", 3), ("y", 9)], "name string, key int")
    members = spark.createDataFrame([("y",), ("a",), ("z",)], "name string")
    got = {r.name: (r.key, r.is_new) for r in new_member_keys(members, existing, ["name"], "key").collect()}
    assert got == {"y": (9, False), "a": (10, True), "z": (11, True)}
