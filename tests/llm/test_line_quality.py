import itertools

import numpy as np
import pyarrow as pa

from lectern.llm.line_quality import forward_backward, line_features, score_quality
from tests.llm.rows import documents, odd_documents, prose


def test_marginals_match_enumeration():
    r = np.random.default_rng(2)
    change, first = r.random((2, 2)) + 0.1, np.array([0, 4, 5, 10])
    odds = r.standard_normal(10)
    p, pair = forward_backward(odds, first, change)
    pairs = iter(pair)
    for a, b in zip(first, first[1:]):
        weight = {}
        for y in itertools.product((0, 1), repeat=b - a):
            w = np.exp(sum(o for o, s in zip(odds[a:b], y) if s))
            weight[y] = w * np.prod([change[i, j] for i, j in zip(y, y[1:])])
        z = sum(weight.values())
        for t in range(b - a):
            assert abs(p[a + t] - sum(w for y, w in weight.items() if y[t]) / z) < 1e-9
        for t in range(b - a - 1):
            want = [[sum(w for y, w in weight.items() if (y[t], y[t + 1]) == (i, j)) / z for j in (0, 1)] for i in (0, 1)]
            assert np.allclose(next(pairs), want)


def test_features_see_the_neighbours_of_the_same_text_only():
    x, text, size = line_features(pa.array(["aa\n##\n", None, "b"]))
    n = x.shape[1] // 3
    assert text.tolist() == [0, 0, 0, 1, 2] and size.tolist() == [2, 2, 0, 0, 1]
    assert np.allclose(x[1, n:2 * n], x[0, :n]) and np.allclose(x[0, 2 * n:], x[1, :n])
    assert not x[0, n:2 * n].any() and not x[2, 2 * n:].any() and not x[4, n:].any()


def test_learns_from_labels_and_holds_out(spark):
    def text(i):
        lines = [prose(i * 10 + k, 12) for k in range(1 + i % 6)]
        return "\n".join(lines) if i % 4 else "\n".join(x.replace(" ", " $$ ") + " ##" for x in lines)

    docs = documents(spark, [(i, text(i), "en", "s") for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    rows = score_quality(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert 60 < len(held) < 180
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) / len(held) > 0.95


def test_odd_rows_labels_and_empty_tables(spark):
    docs = odd_documents(spark, "score", "good", "quality")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 1), (None, 1), (4, None), (5, 7), (99, 0)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0.5 for r in score_quality(docs, labels.limit(0)).collect())
    assert score_quality(docs.limit(0), labels).count() == 0
