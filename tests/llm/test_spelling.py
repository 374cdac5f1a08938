import random
import re
from collections import Counter

import pytest

from lectern.llm import spelling
from lectern.llm.spelling import spelling_forms, words_of
from tests.llm.rows import odd_documents


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(words, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def occurrences(seed):
    """Invented words with few letters, so that many are near each other, some very common."""
    r = random.Random(seed)
    known = ["".join(r.choice("abéÿ") for _ in range(r.randint(6, 9))) for _ in range(400)]
    return [w for w in known for _ in range(r.choice([1, 2, 3, 25, 30, 300]))]


@pytest.mark.parametrize("part", [spelling.PART, 100])
def test_equals_comparing_all_words(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "STEP", 50)
    words = [*occurrences(part), None, "", "short", "aaaaaaaaaa", "aaaaaaaaaa", "aaaaaaaaa", "aaaaaaaaa"]
    df = spark.createDataFrame([(w, "x", 5) for w in words], "word string, near string, n int")
    assert {tuple(r) for r in spelling_forms(df).collect()} == by_comparing_all(words)


def test_chains_lead_to_the_last_form(spark):
    chain = ["missspeling"] * 2 + ["misspeling"] * 20 + ["misspelling"] * 200 + ["mispelling"] * 3
    got = {r.word: (r.form, r.root) for r in spelling_forms(spark.createDataFrame([(w,) for w in chain], "word string")).collect()}
    assert got == {"missspeling": ("misspeling", "misspelling"), "misspeling": ("misspelling", "misspelling"),
                   "mispelling": ("misspelling", "misspelling"), "misspelling": (None, "misspelling")}


def test_words_of_texts(spark):
    texts = ["Straßenbahn, STRASSENBAHN; Élève", None, "", "under_scores x1234567 ÀÖÿ×÷aB " + "long" * 50000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(i, re.sub("[A-Z]+", lambda m: m.group().lower(), w)) for i, t in enumerate(texts)
            for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(tuple, words_of(df).collect())) == sorted(want)


def test_odd_rows(spark):
    df = odd_documents(spark, "word", "n")
    got = spelling_forms(words_of(df))
    assert got.count() == len(by_comparing_all([r.word for r in words_of(df).collect()]))
    assert spelling_forms(words_of(df.limit(0))).count() == 0
