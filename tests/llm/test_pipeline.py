"""The corpus pipeline over small tables of made-up documents."""

from collections import defaultdict

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose


def run(spark, df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_odd_and_copied_documents(spark, tmp_root):
    # an exact copy, junk and a blank text go; different clean texts stay
    clean = [(100 + i, prose(50 + i, 120), "en", "x") for i in range(12)]
    more = documents(spark, [*clean, (200, clean[0][1], "en", "x"), (201, "### $$$ " * 40, "en", "x"), (202, " ", "en", "x")])
    got = defaultdict(int)
    for r in run(spark, odd_documents(spark).unionByName(more), tmp_root).collect():
        assert r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length
        got[r.doc_id] += r.length
    assert not {4, 5, 6, 200, 201, 202} & got.keys()
    assert {i for i, *_ in clean} <= got.keys()


def test_no_documents(spark, tmp_root):
    assert run(spark, odd_documents(spark).limit(0), tmp_root).count() == 0
