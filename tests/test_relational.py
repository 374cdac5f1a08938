"""Distributed dense ranks against a brute-force ranking in Python."""

import random

import pytest

from lectern.operators.relational import dense_rank_desc, dense_ranks_desc


def brute_dense_desc(values):
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    pos = {v: i + 1 for i, v in enumerate(distinct)}
    return [pos[v] if v is not None else len(distinct) + 1 for v in values]


def rows_with_skew(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            a = 0  # one value holds a third of the rows
        elif i % 50 == 1:
            a = None
        else:
            a = rnd.randint(-40, 900)
        b = None if i % 97 == 5 else round(rnd.uniform(-5, 5), 2)
        rows.append((i, a, b))
    return rows


@pytest.mark.parametrize("buckets", [None, 1, 3, 64])
def test_dense_ranks_match_brute_force(spark, buckets):
    rows = rows_with_skew()
    df = spark.createDataFrame(rows, "id int, a bigint, b double")
    got = {r.id: (r.ra, r.rb) for r in
           dense_ranks_desc(df, {"a": "ra", "b": "rb"}, buckets).collect()}
    ra = brute_dense_desc([r[1] for r in rows])
    rb = brute_dense_desc([r[2] for r in rows])
    assert len(got) == len(rows)
    assert all(got[r[0]] == (ra[i], rb[i]) for i, r in enumerate(rows))


def test_dense_rank_single_value_and_all_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, None)], "id int, a int")
    got = sorted((r.id, r.r) for r in dense_rank_desc(df, "a", "r").collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 2)]
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, a int")
    assert sorted(r.r for r in dense_rank_desc(nulls, "a", "r").collect()) == [1, 1]


def test_dense_rank_window_is_partitioned_by_value_range(spark):
    df = spark.createDataFrame(rows_with_skew(300), "id int, a bigint, b double")
    plan = dense_rank_desc(df, "a", "r")._jdf.queryExecution().executedPlan().toString()
    rank_windows = [ln for ln in plan.splitlines() if "Window [dense_rank(" in ln]
    assert rank_windows
    # the rank window runs per value range; the one unpartitioned window sums
    # the small table of range sizes
    assert all("windowspecdefinition(_r" in ln for ln in rank_windows)

