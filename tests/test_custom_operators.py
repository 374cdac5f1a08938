"""Operators Spark lacks, checked against brute force on small inputs."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lectern.operators.graph import connected_components, pagerank
from lectern.operators.intervals import overlapping_pairs
from lectern.plans import analytics
from lectern.plans.loads import Sources
from tests.conftest import sf_dir


def _brute_overlaps(rows):
    by = defaultdict(list)
    for k, i, s, e in rows:
        if k is not None and s is not None and e is not None and e > s:
            by[k].append((i, s, e))
    out = set()
    for k, items in by.items():
        for (i1, s1, e1), (i2, s2, e2) in itertools.combinations(items, 2):
            if s1 < e2 and s2 < e1:
                a, b = sorted([i1, i2])
                ov = (min(e1, e2) - max(s1, s2)).total_seconds()
                out.add((k, a, b, int(ov * 1_000_000)))
    return out


def test_overlaps_match_brute_force_on_edge_cases(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        ("u1", "s1", t, t + 30 * m),             # overlaps s2
        ("u1", "s2", t + 10 * m, t + 20 * m),
        ("u1", "s3", t + 30 * m, t + 40 * m),     # touches s1 only at its end
        ("u1", "s4", t, t + 30 * m),             # same start as s1
        ("u1", "s5", t - 900 * m, t + 5000 * m),  # very long, spans many buckets
        ("u2", "s6", t + 10 * m, t + 20 * m),     # other user
        ("u1", "s7", t + 50 * m, t + 45 * m),     # ends before it starts: ignored
        (None, "s8", t, t + m),
        ("u1", "s9", t + 14 * m + dt.timedelta(seconds=59), t + 15 * m + dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, "k string, id string, s timestamp_ntz, e timestamp_ntz")
    got = {tuple(r) for r in overlapping_pairs(df, "k", "id", "s", "e").collect()}
    assert got == _brute_overlaps(rows)


def test_overlapping_sessions_match_self_join(spark):
    s = Sources(spark, sf_dir("odd")).sessions
    got = analytics.overlapping_sessions(s)
    a, b = s.alias("a"), s.alias("b")

    def ok(p):
        return F.col(f"{p}.ended_at") > F.col(f"{p}.started_at")
    want = (a.join(b, (F.col("a.user_id") == F.col("b.user_id"))
                   & (F.col("a.session_id") < F.col("b.session_id")))
            .where(ok("a") & ok("b") & (F.col("a.started_at") < F.col("b.ended_at"))
                   & (F.col("b.started_at") < F.col("a.ended_at")))
            .select(F.col("a.user_id"), F.col("a.session_id"), F.col("b.session_id")))
    assert sorted(map(tuple, got.select("user_id", "session_a", "session_b").collect())) == \
        sorted(map(tuple, want.collect()))
    assert got.where(F.col("overlap_seconds") < 0).count() == 0


def test_a_chain_of_a_thousand_accounts_is_one_group(spark):
    # made-up accounts, each linked to the next by a token of their own, in mixed order
    edges = [(f"u{i * 7919 % 1000:04d}", f"t{i + k}") for i in range(1000) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(edges, "node string, token string")).collect()
    assert len(got) == 1000 and {r.component for r in got} == {"u0000"}


def test_connected_components_match_union_find(spark):
    # made-up accounts: a chain linked through alternating emails and usernames
    edges = [("a", "e1"), ("b", "e1"), ("b", "n1"), ("c", "n1"), ("c", "e2"), ("d", "e2"),
             ("x", "e9"), ("y", "e9"), ("z", "n7")]
    df = spark.createDataFrame(edges, "node string, token string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v
    by_token = defaultdict(list)
    for n, t in edges:
        by_token[t].append(n)
        find(n)
    for ns in by_token.values():
        for n in ns[1:]:
            ra, rb = find(ns[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    want = {n: min(ms) for ms in comps.values() for n in ms}
    assert got == want


def test_duplicate_accounts_normalise_and_skip_blanks(spark):
    # made-up accounts: emails differ only by case and spaces; blanks never link
    rows = [("U1", " A@x.org", "ann"), ("U2", "a@x.org ", "bob"), ("U3", "c@x.org", "BOB"),
            ("U4", "", ""), ("U5", "", ""), ("U6", None, "solo")]
    users = spark.createDataFrame(rows, "user_id string, email string, username string")
    got = {(r.user_id, r.account_group, r.group_size)
           for r in analytics.duplicate_accounts(users).collect()}
    assert got == {("U1", "U1", 3), ("U2", "U1", 3), ("U3", "U1", 3)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "a", 3.0), ("b", "c", 1.0), ("c", "b", 1.0),
             ("c", "a", 2.0), ("a", "c", 2.0), ("d", "a", 1.0), ("a", "d", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-6 * r[idx[n]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_sketch_estimates_within_bounds(spark):
    s = Sources(spark, sf_dir("sf0.01")).sessions.where(
        F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
    est = analytics.approx_daily_unique_readers(s)
    exact_book = s.groupBy(F.to_date("started_at").alias("day"), "book_id").agg(
        F.count_distinct("user_id").alias("n")).select(F.lit("book").alias("scope"), "*")
    exact_day = s.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count_distinct("user_id").alias("n")).select(
        F.lit("day").alias("scope"), "day", F.lit(None).cast("string").alias("book_id"), "n")
    exact = exact_book.unionByName(exact_day)
    e = est.alias("e").join(exact.alias("x"), (F.col("e.scope") == F.col("x.scope"))
                            & (F.col("e.day") == F.col("x.day"))
                            & F.col("e.book_id").eqNullSafe(F.col("x.book_id")), "full")
    assert e.where(F.col("e.scope").isNull() | F.col("x.scope").isNull()).count() == 0
    bad = e.where(F.abs(F.col("readers_estimate") - F.col("n"))
                  > F.greatest(F.lit(1.0), F.col("n") * 0.05))
    assert bad.count() == 0


def test_top_books_threshold(spark):
    s = Sources(spark, sf_dir("sf0.01")).sessions
    got = {r.book_id for r in analytics.approx_top_books(s).collect()}
    n = s.count()
    counts = {r.book_id: r.c for r in s.groupBy("book_id").agg(F.count("*").alias("c")).collect()}
    assert {b for b, c in counts.items() if b is not None and c >= 0.01 * n} <= got
    assert all(counts[b] >= 0.009 * n for b in got)
