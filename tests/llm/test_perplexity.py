import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lectern.llm.perplexity import ORDER, base_counts, count_grams, good_documents, judge_quality, kneser_ney
from tests.llm.rows import documents, odd_documents, prose


def brute_counts(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeat = {i + k for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))


def test_counts_match_their_definition():
    texts = [None, "", "\n\n", "a", "é# ü\n\n é# ü\né# ü\n", "a b c d e f a b c d e", "x " * 30, "l1 l\nl2\nl1 l\n l2\nl2\n", "ab\x0bc\x0c#|"]
    got = base_counts(pa.array(texts, pa.string()))
    assert list(zip(*[v.tolist() for v in got.values()])) == [brute_counts(t) for t in texts]


def grams(text):
    return {text[i:i + ORDER] for i in range(len(text) - ORDER + 1)}


def brute_model(texts, judged):
    """log-probability of each n-gram of ``judged`` under a model of ``texts``, by definition."""
    counts = collections.Counter(g for t in texts for g in grams(t))
    levels = [{g: counts[g] for g in counts.keys() | grams(judged)}]
    while len(levels) < ORDER:
        lower = collections.Counter({g[1:]: 0 for g in levels[-1]})
        lower.update(g[1:] for g, c in levels[-1].items() if c > 0)
        levels.append(lower)
    p = {"": 1 / (len(levels[-1]) + 1)}
    for level in reversed(levels):
        n = collections.Counter(level.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        cut = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else 0 for i in (1, 2, 3)]
        cut = [0] + [c if c > 0 else i / 2 for i, c in enumerate(cut, 1)]
        total, saved = collections.Counter(), collections.Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            saved[g[:-1]] += cut[min(c, 3)]
        for g, c in level.items():
            base, context = p[g[1:]], g[:-1]
            p[g] = (c - cut[min(c, 3)] + saved[context] * base) / total[context] if total[context] else base
    return {g: math.log(p[g]) for g in levels[0]}


def test_probabilities_match_their_definition(spark):
    texts, other = [prose(i, 60) for i in range(20)], "xq zxx " + "zz " * 40 + prose(3, 5)
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate([*texts, other])])
    got = {r.gram: r for r in kneser_ney(count_grams(docs)).collect()}
    want = brute_model(texts, other)        # the repeated words keep the other text out of the counts
    assert got.keys() == want.keys() and all(abs(got[g].logp - want[g]) < 1e-9 for g in want)
    # what one text alone has is worth less to that text, and nothing changes for the others
    once = [g for g, n in collections.Counter(g for t in texts for g in grams(t)).items() if n == 1]
    assert once and np.mean([got[g].own - got[g].logp for g in once]) < -0.5
    assert all(got[g].own == got[g].logp for g in grams(other) - set().union(*map(grams, texts)))


def test_rejects_what_is_no_text(spark):
    r = random.Random(1)
    noise = [" ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(70)) for _ in range(5)]
    docs = documents(spark, [(i, prose(i, 150), "en" if i % 2 else None, "s") for i in range(200)]
                     + [(1000 + i, t, "en", "s") for i, t in enumerate(noise)] + [(2000, "word " * 50, "en", "s")])
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(rows[i].kept for i in range(200))
    assert not any(rows[1000 + i].kept or rows[1000 + i].base_failed for i in range(5))
    assert rows[2000].base_failed and not rows[2000].kept


def test_much_noise_does_not_vouch_for_itself(spark):
    r = random.Random(3)
    # made-up noise without symbols, so that the model learns from it
    noise = [" ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(90)) for _ in range(60)]
    rows = [(i, prose(i, 150), "en", "s") for i in range(300)] + [(1000 + i, t, "en", "s") for i, t in enumerate(noise)]
    assert {r.doc_id for r in judge_quality(documents(spark, rows)).where("kept").collect()} == {*range(300)}


def test_large_groups_of_near_copies_stay(spark):
    # one text in three is the same but for its last word
    rows = [(i, prose(i, 150), "en", "s") for i in range(400)] + [(1000 + i, f"{prose(1, 149)} {prose(i, 1)}", "en", "s") for i in range(200)]
    assert judge_quality(documents(spark, rows)).where("kept").count() == 600


def test_a_corpus_of_mixed_style_still_rejects_noise(spark):
    r = random.Random(4)

    def letters(n):     # made-up noise
        return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))

    # names and terms that no other text has make some texts harder to predict than others
    rows = [(i, f"{prose(i, 150)} {letters(i % 5 * 4)}", "en", "s") for i in range(300)]
    rows += [(1000 + i, letters(120), "en", "s") for i in range(5)]
    assert {r.doc_id for r in judge_quality(documents(spark, rows)).where("kept").collect()} == {*range(300)}


def test_shards_add_up(spark, monkeypatch):
    docs = odd_documents(spark)
    whole = sorted(judge_quality(docs).collect(), key=str)
    monkeypatch.setattr("lectern.llm.perplexity.SHARD", 5000)
    parts = sorted(judge_quality(docs).collect(), key=str)
    assert [r[:8] for r in whole] == [r[:8] for r in parts]
    assert all(a.perplexity == b.perplexity or abs(a.perplexity - b.perplexity) < 1e-4 for a, b in zip(whole, parts))


def test_copies_and_junk_do_not_move_the_band(spark):
    r = random.Random(2)

    def junk():     # made-up noise: letters and symbols without sense
        return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz#*$%", k=6)) for _ in range(70))

    rows = [(i, prose(i, 150), "de" if i % 2 else "en", "s") for i in range(80)]
    rows += [(1000 + i, prose(1, 150), "de", "s") for i in range(120)]
    rows += [(2000 + i, junk(), "en", "s") for i in range(60)] + [(3000 + i, junk(), "de", "s") for i in range(5)]
    rows += [(4000, prose(500, 150), "fr", "s"), (4001, junk(), "fr", "s"), (4002, junk(), "es", "s")]
    kept = {r.doc_id for r in judge_quality(documents(spark, rows)).where("kept").collect()}
    assert kept == {*range(80), *range(1000, 1120), 4000}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, "total", "grams", "logp")
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.base_failed and r.perplexity is None or r.n_words or math.isfinite(r.perplexity) for r in rows)
    left = good_documents(docs)
    assert left.columns == docs.columns and {4, 5, 6, 9}.isdisjoint(r.doc_id for r in left.collect())
    assert judge_quality(docs.limit(0)).count() == 0 and good_documents(docs.limit(0)).count() == 0
