import datetime as dt
import random
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern import schemas
from lectern.operators import incremental as inc
from lectern.plans.loads import merge_insert, merge_upsert
from lectern.sources.store import TableStore

SCHEMA = "k string, name string, born int, c date"
D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_upsert_collapse_takes_fixed_from_first_and_changes_from_last(spark):
    # an author arrives again with a new name and another birth year; then a NULL name
    feed = spark.createDataFrame([
        ("a1", "Ann", 1970, D(2024, 1, 1)),
        ("a1", "Anne", 1971, D(2024, 2, 1)),
        ("a1", None, 1972, D(2024, 3, 1)),
        ("a2", "Bo", 1980, D(2024, 1, 5)),
        ("a2", "Bo", 1980, D(2024, 1, 5)),   # exact repeat
        ("a3", "Cy", None, None),            # never loads: no cursor
    ], SCHEMA)
    got = inc.collapse_upserts(inc.after_cursor(feed, "c", "2000-01-01"), "k", "c", ["name"])
    assert rows(got) == [("a1", None, 1970, D(2024, 1, 1)), ("a2", "Bo", 1980, D(2024, 1, 5))]


def test_ties_on_one_cursor_take_the_largest_remaining_columns(spark):
    feed = spark.createDataFrame([
        ("a1", "Zed", 1, D(2024, 1, 1)), ("a1", "Amy", 9, D(2024, 1, 1)),
        ("a1", None, 5, D(2024, 1, 1))], SCHEMA)
    up = inc.collapse_upserts(feed, "k", "c", ["name"])
    assert rows(up) == [("a1", "Zed", 1, D(2024, 1, 1))]
    first = inc.collapse_inserts(feed, "k", "c")
    assert rows(first) == [("a1", None, 5, D(2024, 1, 1))]


def test_one_key_twice_in_a_batch_gives_one_row_whatever_the_order(spark):
    base = [("a1", "X", 1, D(2024, 1, 2)), ("a1", "Y", 2, D(2024, 1, 3))]
    for order in (base, base[::-1]):
        got = inc.collapse_upserts(spark.createDataFrame(order, SCHEMA), "k", "c", ["name"])
        assert rows(got) == [("a1", "Y", 1, D(2024, 1, 2))]


def test_high_water_with_empty_and_null_targets(spark):
    src = spark.createDataFrame([("x", None, 1, D(2024, 1, 1)), ("y", None, 2, D(2024, 2, 1)),
                                 ("z", None, 3, None)], SCHEMA)
    empty = src.limit(0)
    assert inc.after_high_water(src, empty, "c", "c").count() == 3
    nulls = src.where(F.col("c").isNull())
    assert inc.after_high_water(src, nulls, "c", "c").count() == 3
    part = src.where(F.col("k") == "x")
    assert [r.k for r in inc.after_high_water(src, part, "c", "c").collect()] == ["y"]


def test_cursor_is_compared_in_the_columns_type(spark):
    df = spark.createDataFrame([("a", None, 1, D(2000, 1, 1)), ("b", None, 1, D(2000, 1, 2))],
                               SCHEMA)
    assert [r.k for r in inc.after_cursor(df, "c", "2000-01-01").collect()] == ["b"]
    assert [r.k for r in inc.after_cursor(df, "c", "2000-01-01", inclusive=True)
            .orderBy("k").collect()] == ["a", "b"]
    plan = inc.after_cursor(df, "c", "2000-01-01")._jdf.queryExecution().optimizedPlan().toString()
    assert "cast" not in plan.lower().split("filter")[1].split("\n")[0]


VERSIONS = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]),
                              st.sampled_from(["success", "failed", None]),
                              st.integers(0, 3), st.integers(1, 4)), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None)
@given(VERSIONS, st.integers(0, 10_000))
def test_merges_are_exact_in_any_arrival_order(spark, versions, seed):
    """Versions split into batches in any order merge to the one-shot load."""
    spec = schemas.FeedSpec("t", schemas.ddl("k string, status string, amount int, c date"),
                            "k", "c", "upsert", ("status", "c"))
    base = [(k, s, a, D(2024, 1, c)) for k, s, a, c in versions]
    want = rows(inc.collapse_upserts(spark.createDataFrame(base, spec.schema), "k", "c",
                                     spec.update_cols))
    want_first = rows(inc.collapse_inserts(spark.createDataFrame(base, spec.schema), "k", "c"))
    rnd = random.Random(seed)
    shuffled = base[:]
    rnd.shuffle(shuffled)
    cut = rnd.randint(0, len(shuffled))
    store = TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/prop-{uuid.uuid4().hex}")
    ins = schemas.FeedSpec("t_ins", spec.schema, "k", "c", "insert")
    for batch in (shuffled[:cut], shuffled[cut:], shuffled[:cut]):   # the replay changes nothing
        if batch:
            df = spark.createDataFrame(batch, spec.schema)
            merge_upsert(store, spec, df)
            merge_insert(store, ins, df)
    assert rows(store.read("t")) == want
    assert rows(store.read("t_ins")) == want_first


def test_bounded_replace_keeps_old_rows_and_replaces_recent(spark):
    schema = "k string, d date, v int"
    target = spark.createDataFrame([("a", D(2024, 1, 1), 1), ("a", D(2024, 3, 1), 2),
                                    ("b", D(2024, 3, 2), 3)], schema)
    fresh = spark.createDataFrame([("a", D(2024, 3, 1), 20)], schema)
    got = inc.bounded_replace(target, fresh, "k", "d", D(2024, 2, 1))
    assert rows(got) == [("a", D(2024, 1, 1), 1), ("a", D(2024, 3, 1), 20),
                         ("b", D(2024, 3, 2), 3)]
