import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lectern.llm.packing import binary_lengths, encode, encoder, pack
from tests.llm.rows import documents, odd_documents


def test_lengths_are_falling_powers_of_two():
    for n in range(1, 3000):
        parts = list(binary_lengths(n, 1024))
        assert sum(parts) == n and parts == sorted(parts, reverse=True)
        assert all(p & (p - 1) == 0 and p <= 1024 for p in parts)


def test_pieces_give_the_tokens_back(spark):
    texts = ["", None, "a", "Tab\tand  spaces \n\n x", "don't 12345 <|endoftext|> ünï çö 漢字 🙂", "a<|endoftext|><|endoftext|>\n b <|endoftext|", "word " * 2000, "x" * 5000]
    rows = pack(documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids, at = [], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and len(r.ids) == 4 * r.length and r.offset == 0
            ids += np.frombuffer(r.ids, "<u4").tolist()
            at += r.length
        assert ids == t.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.doc_tokens == len(ids) for r in pieces[i])
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark, "ids", "start")
    assert pack(docs).where("start = 0").count() == docs.count()
    assert pack(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack(docs, max_tokens=1000)


def test_long_runs_of_white_space():
    enc = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for run in (" " * 10000, "\n" * 10001, " \n\t　\x85" * 2100):
        for after in ("", "b", " x", "1", ".", "'s", "<|endoftext|>", "\x1cq"):
            text = f"é a{run}{after}"
            for whole in (text, run + after, text + text):
                assert encode(enc, whole) == enc.encode(whole, allowed_special="all")
    text = "a" + " " * 2_000_000 + "b"
    assert enc.decode(encode(enc, text)) == text
