import numpy as np

from lectern.llm.passages import compact_windows, matching_runs, shared_passages, without_passages
from tests.llm.rows import documents, odd_documents, prose


def test_compact_windows_match_their_definition():
    r = np.random.default_rng(1)
    for n in (5, 40, 300):
        h, first = r.integers(0, 2 ** 63, n, dtype=np.uint64), np.array([0, n // 3, n // 3, n])
        want = set()
        for a, b in zip(first, first[1:]):
            for c in range(a, b):
                left = next((i + 1 for i in range(c - 1, a - 1, -1) if h[i] < h[c]), a)
                right = next((i - 1 for i in range(c + 1, b) if h[i] < h[c]), b - 1)
                if right - left + 1 >= 7:
                    want.add((c, left, right))
        assert set(zip(*[x.tolist() for x in compact_windows(h, first, 7)])) == want


def test_runs_bridge_small_gaps_only():
    hit = np.ones(200, bool)
    hit[60:65] = False
    assert matching_runs(hit, 46) == [(0, 199)]
    hit[60:130] = False
    assert matching_runs(hit, 46) == [(0, 59), (130, 199)]


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(500, 70)
    changed = shared.split()
    changed[35] = "changed"
    rows = [(i, prose(i, 120), "en", "s") for i in range(40)]
    rows += [(100 + i, f"{prose(100 + i, 40)}\n{shared}\n{prose(300 + i, 30)}", "en", "s") for i in range(30)]
    rows += [(200, f"{prose(600, 90)} {' '.join(changed)}", "en", "s"), (201, shared.upper(), "en", "s")]
    docs = documents(spark, rows)
    found = {}
    for r in shared_passages(docs).collect():
        assert r.source_doc_id < r.doc_id
        found.setdefault(r.doc_id, []).append((r.start_word, r.end_word))
    assert set(found) == {*range(101, 130), 200, 201}
    assert all((40, 110) in found[i] for i in range(101, 130)) and (0, 70) in found[201]
    left = {r.doc_id: r for r in without_passages(docs).collect()}
    texts = {i: t for i, t, _, _ in rows}
    assert all(left[i].text == texts[i] for i in (*range(40), 100))
    assert left[105].text == f"{prose(105, 40)}\n{prose(305, 30)}" and left[105].n_chars == len(left[105].text)
    assert 201 not in left and "changed" not in left[200].text


def test_an_earlier_part_of_a_passage_hides_nothing(spark):
    rows = []
    for i in range(40):
        passage = prose(5000 + i, 55).split()
        for k, n in enumerate((49, 55, 55)):
            rows.append((3 * i + k, f"{prose(1000 * k + i, 59)} x{k} {' '.join(passage[:n])} y{k} {prose(7000 + 100 * k + i, 60)}", "en", "s"))
    found = {(r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in shared_passages(documents(spark, rows)).collect()}
    assert found == {(3 * i + 2, 3 * i + 1, 60, 115) for i in range(40)}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, "spans", "keys", "a")
    assert {r.doc_id for r in shared_passages(docs).collect()} == {2, 7, 8}
    left = without_passages(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, (1, 3, 4, 5, 6, None, None, 9, 10, 11)))
    assert shared_passages(docs.limit(0)).count() == 0 and without_passages(docs.limit(0)).count() == 0
