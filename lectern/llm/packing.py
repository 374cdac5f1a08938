"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two, the
longest first: as many full-length pieces as fit, then the binary digits of the
rest. Each piece is a sequence of its own, so none crosses documents, none needs
padding, and all sequences of one length form a bucket that trains as one shape."""

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

MAX_TOKENS = 1024
END_ID = 0              # closes every document
SPECIAL = {"<|endoftext|>": 50256}      # marks that are one token wherever a text holds them

# how the vocabulary's byte-level tokenizer splits a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space in the pattern's sense. The pattern steps back over each run of it, and a run of a
# million characters exhausts that; long runs are therefore cut out and merged on their own.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")

SEQUENCES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")


@lru_cache(maxsize=1)
def encoder(ranks_file: str):
    """The byte-level BPE encoder of a rank file, loaded once per process."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(enc, text: str) -> list[int]:
    """Token ids of a whole text."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # before a word, the run's last character belongs to what follows
        word = run.end() < len(text) and not text.startswith(tuple(SPECIAL), run.end())
        end = run.end() - word
        ids += enc.encode(text[at:run.start()], allowed_special="all")
        ids += enc._encode_single_piece(text[run.start():end])
        at = end
    return ids + enc.encode(text[at:], allowed_special="all")


def binary_lengths(n: int, longest: int) -> Iterator[int]:
    """Powers of two, at most ``longest`` each and falling, that add up to ``n``."""
    for _ in range(n // longest):
        yield longest
    rest, bit = n % longest, longest >> 1
    while rest:
        if rest & bit:
            yield bit
            rest -= bit
        bit >>= 1


def pack(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", max_tokens: int = MAX_TOKENS,
         tokenizer_dir: str | None = None) -> DataFrame:
    """One row per sequence: doc_id, start (ids of the document before it), length,
    ids (its token ids as little-endian unsigned 32-bit integers), doc_tokens (ids
    of the whole document with its end mark), sequence_id, offset (0: a sequence
    holds one piece).

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    is one sequence with the end mark alone; repeated rows are packed each on
    their own; an empty table gives no sequences. ``max_tokens`` must be a power
    of two. ``ranks`` names the vocabulary's rank file in ``tokenizer_dir``, which
    defaults to TOKENIZER_DIR of the process that runs the task. Sequence ids are
    unique within one run. No data moves between tasks: pass a stored table."""
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks))
        sequence = TaskContext.get().partitionId() << 33
        out, held = [], 0
        for batch in batches:
            ids_col, texts = batch.column(0), batch.column(1)
            for i in range(batch.num_rows):
                ids = np.asarray([*encode(enc, texts[i].as_py() or ""), END_ID], "<u4")
                at, doc = 0, ids_col[i].as_py()
                for length in binary_lengths(len(ids), max_tokens):
                    out.append((doc, at, length, ids[at:at + length].tobytes(), len(ids),
                                sequence, 0))
                    at += length
                    sequence += 1
                held += len(ids)
                if held > 1 << 20:          # about 4 MB of ids
                    yield to_batch(out)
                    out, held = [], 0
        if out:
            yield to_batch(out)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = [c.split()[0] for c in SEQUENCES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, SEQUENCES)
