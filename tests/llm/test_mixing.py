from collections import defaultdict

from lectern.llm.mixing import mix, settle, source_targets, take_mix
from tests.llm.rows import documents, odd_documents, prose


def test_targets_stop_at_the_limit_and_the_rest_is_shared(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 500, None: 40}
    got = {r.source: r.target for r in
           source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight = dict(zip(["a", "b", "c", "d", None], (1, 2, 3, 1, 2)))
    full: set = set()
    while True:         # the same rule, spelled out
        rate = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in sizes if s not in full and rate * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    want = {s: 3.0 * sizes[s] if s in full else rate * weight[s] for s in sizes}
    assert full and all(abs(got[s] - want[s]) < 1e-6 for s in sizes)
    assert abs(sum(got.values()) - sum(sizes.values())) < 1e-6


def test_settling_keeps_the_words_and_the_expectation():
    sizes, taken = [900, 300, 120, 60, 50, 40, 30, 20, 10, 5], defaultdict(int)
    for seed in range(3000):
        out = settle(sizes, [0.3] * 10, [seed * 1000 + i for i in range(10)])
        assert abs(sum(s * p for s, p in zip(sizes, out)) - 0.3 * sum(sizes)) < 1e-6
        assert sum(0 < p < 1 for p in out) <= 1
        for i, p in enumerate(out):
            taken[i] += p
    assert all(abs(taken[i] / 3000 - 0.3) < 0.05 for i in range(10))


def test_sources_meet_their_targets(spark):
    docs = documents(spark, [(i, prose(i, 20 + i % 60), "en", "big" if i % 3 else f"s{i % 5}") for i in range(1500)])
    rows = mix(docs).collect()
    words, target = defaultdict(int), {}
    for r in rows:
        words[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(rows) == 1500
    assert all(abs(words[s] - target[s]) < 80 for s in target)
    assert sorted(map(str, mix(docs.repartition(7)).collect())) == sorted(map(str, rows))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, "size", "target", "copies")
    rows = mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.copies == 0 for r in rows if r.size == 0)
    assert take_mix(docs).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0 and take_mix(docs.limit(0)).count() == 0


def test_repeated_rows_meet_their_target_too(spark):
    docs = documents(spark, [(i % 4, prose(i % 4, 50), "en", "a") for i in range(400)]
                     + [(1000 + i, prose(i, 30), "en", "b") for i in range(500)])
    target = {r.source: r.target for r in mix(docs).select("source", "target").distinct().collect()}
    words = defaultdict(int)
    for r in take_mix(docs).select("source", "text").collect():
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - target[s]) <= 60 for s in target)
