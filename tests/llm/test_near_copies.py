import random
import re

from lectern.llm.near_copies import near_copy_groups, one_of_each, overlap_counts
from tests.llm.rows import documents, odd_documents, prose

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def brute_groups(rows):
    """(number of shingles, smallest linked index) per row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    return [(len(s), rows[g][0]) for s, g in zip(sets, group)]


def edited(text, r, edits):
    w = text.split()
    for _ in range(edits):
        k = r.randrange(len(w))
        r.choice((lambda: w.insert(k, "new"), lambda: w.pop(k), lambda: w.__setitem__(k, "other")))()
    return " ".join(w)


def test_groups_match_all_pairs(spark):
    r = random.Random(5)
    texts = [prose(i, r.randint(1, 60)) for i in range(60)]
    base = prose(999, 300)
    texts += [edited(base, r, k % 14) for k in range(80)]           # near and less near copies of one text
    chain = [base.upper()]
    for _ in range(25):                                             # each close to the one before it only
        chain.append(edited(chain[-1], r, 5))
    common = prose(77, 60)
    texts += chain + [f"{common} {prose(200 + i, 40)}" for i in range(30)] + ["a b c", "A  b\nC", "a b", ""]
    r.shuffle(texts)
    rows = list(enumerate(texts))
    got = {x.doc_id: (x.n_shingles, x.component_id)
           for x in near_copy_groups(documents(spark, [(i, t, "en", "s") for i, t in rows])).collect()}
    assert [got[i] for i in range(len(rows))] == brute_groups(rows)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, "n", "keys", "node", "component_id")
    rows = near_copy_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {(r.doc_id, r.n_shingles > 0): r.component_id for r in rows}
    assert group[2, True] == 1 and group[7, True] == 3 and group[4, False] == 4
    kept = one_of_each(docs)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == [1, 3, 4, 5, 6, 9, 10, 11] and ids.count(None) == 2
    assert near_copy_groups(docs.limit(0)).count() == 0 and one_of_each(docs.limit(0)).count() == 0


def test_blocks_add_up_to_the_overlaps(spark, monkeypatch):
    r = random.Random(3)
    sets = {i: r.sample(range(-60, 60), r.randint(1, 50)) for i in range(40)}
    # document 0 has many partners, so that several blocks share them
    pairs = [(0, b) for b in range(1, 40)] + [(a, b) for a in range(1, 40) for b in range(a + 1, 40) if r.random() < 0.1]
    monkeypatch.setattr("lectern.llm.near_copies.BLOCK", 100)
    got = overlap_counts(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(
        [(i, len(s), s) for i, s in sets.items()], "node long, n long, keys array<long>")).collect()
    assert sorted(map(tuple, got)) == sorted(
        (a, b, len(sets[a]), len(sets[b]), len({*sets[a]} & {*sets[b]})) for a, b in pairs)
