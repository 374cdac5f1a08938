import numpy as np
from pyspark.sql import functions as F

from lectern.llm.nearest import BLOCK_BYTES, block_count, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_finds_the_largest_inner_products(spark):
    x = np.random.default_rng(3).standard_normal((3000, 32)).astype(np.float32)
    x[500:520] = x[500]                                 # ties
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    found = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    d, hit = x.astype(np.float64), 0
    for q in range(0, 3000, 50):
        s = d @ d[q]
        order = [i for i in np.lexsort((np.arange(3000), -s)) if i != q][:10]
        got = [found[q][k] for k in range(1, 11)]
        hit += len({i for i, _ in got} & set(order))
        assert all(abs(s[i] - v) < 1e-9 for i, v in got)
    assert hit >= 0.99 * 600
    assert [i for i, _ in (found[500][k] for k in range(1, 11))] == list(range(501, 511))


def test_copies_stay_few_until_blocks_are_full():
    assert block_count(0, 4096, 64) == block_count(4000, 4096, 64) == 1
    assert block_count(500_000, 4096, 64) == 16
    rows = 100_000_000
    assert rows / block_count(rows, 4096, 64) * 64 * 8 <= BLOCK_BYTES


def test_small_blocks_find_the_same(spark, monkeypatch):
    x = np.random.default_rng(4).standard_normal((400, 8))
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    whole = sorted(nearest(df, F.col("vec_id") % 5 == 0, k=3).collect())
    for name, value in (("BLOCK", 50), ("QUERY_BLOCK", 10), ("PAIRS", 100)):
        monkeypatch.setattr(f"lectern.llm.nearest.{name}", value)
    found = sorted(nearest(df, F.col("vec_id") % 5 == 0, k=3).collect())
    assert len(found) == len(whole) and len(set(found) & set(whole)) >= 0.97 * len(whole)


def test_odd_vectors_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [1.0]), (8, []), (None, [5.0, 5.0]), (9, [2.0, 0.0]), (9, [2.0, 0.0])]
    df = spark.createDataFrame([(i, v, "extra") for i, v in rows], SCHEMA)
    got = [(r.rank, r.vec_id, r.score) for r in nearest(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()]
    assert got == [(1, 9, 2.0), (2, 9, 2.0), (3, 1, 1.0)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
