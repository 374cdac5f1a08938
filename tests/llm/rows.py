"""Small tables for the tests of the text operators. All texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented prose: the same seed gives the same words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ba", "ne", "ti", "lo", "su", "ra", "mi", "ko")) for _ in range(r.randint(1, 4)))
                    for _ in range(words))


def documents(spark, rows):
    """rows: (doc_id, text, lang, source)."""
    return spark.createDataFrame([(i, t, l, s, len(t or "")) for i, t, l, s in rows], DOCUMENTS)


def odd_documents(spark, *clashing: str):
    """Nulls, an empty and a blank text, a very long one, repeated rows, one id with two
    texts, and more columns named ``clashing``."""
    a, b = prose(1, 80), prose(2, 90)
    rows = [(1, a, "en", "x"), (2, a, "en", "x"), (3, b, None, None), (4, None, "en", "y"), (5, "", "en", "y"),
            (6, " \n\t ", None, "y"), (7, b, "en", "x"), (7, b, "en", "x"), (8, a, "en", "x"), (8, b, "de", "y"),
            (None, prose(3, 70), "en", "x"), (None, None, None, None), (9, "one two", "en", "x"),
            (10, prose(4, 30000), "en", "z"), (11, "é " * 60, "fr", "z")]
    df = documents(spark, rows)
    for name in clashing:
        df = df.selectExpr("*", f"'kept' as `{name}`")
    return df
