"""Spelling variants: words that differ by one letter, grouped under the usual spelling.

Every word generates its edits: each letter left out, and each letter replaced by a later one
of the alphabet (so that a pair of words is generated from one side only). Bloom filters of
the vocabulary, one per word length and small enough for every task, tell which edits may be
words. Only those are shuffled, to an exact join with the vocabulary that removes the false ones.

The filters have a fixed largest size. A larger vocabulary is cut into parts by hash, and
the edits are probed against one part after another."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import stored
from lectern.llm.words import U64, mix

LETTERS = "A-Za-z\\u00C0-\\u00FF"
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10                      # how much more common the usual spelling is at least

PART = 1 << 22                  # words in the filters at once: 16 MB at most
PER_BLOCK = 2                   # words in a block of 64 bits
TASK = 50_000                   # words whose edits one task generates
STEP = 1 << 13                  # letters that are edited at once

BASE = 0x9E3779B97F4A7C15       # of the hash: letter times base to the power of its place, summed
INVERSE = pow(BASE, -1, 1 << 64)


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every word in the whole texts of ``docs``: unbroken runs of Latin
    letters, A-Z in lower case. Shorter words are left out; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


class Spelled(NamedTuple):
    """The letters of a batch of words, one after another."""
    code: np.ndarray            # code point of each letter
    power: np.ndarray           # what its place multiplies it by
    word: np.ndarray            # index of its word
    place: np.ndarray           # its place in the word
    size: np.ndarray            # letters of each word
    total: np.ndarray           # hash of each word
    before: np.ndarray          # hash of the letters before


def spelled(words: list[str]) -> Spelled:
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(U64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    begin = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(code)) - begin[word]
    power = np.cumprod(np.full(int(size.max(initial=0)) + 1, BASE, U64))[place]
    running = np.concatenate((np.zeros(1, U64), np.cumsum(code * power, dtype=U64)))
    return Spelled(code, power, word, place, size, running[begin + size] - running[begin],
                   running[:-1] - running[begin][word])


def bits_of(mixed: np.ndarray) -> np.ndarray:
    """The four bits that a word sets in its block."""
    one, low = U64(1), U64(63)
    return (one << (mixed & low) | one << (mixed >> U64(6) & low)
            | one << (mixed >> U64(12) & low) | one << (mixed >> U64(18) & low))


class Filters(NamedTuple):
    """Blocked Bloom filters, one per word length, in one array of 64-bit blocks."""
    lengths: np.ndarray         # rising
    start: np.ndarray           # first block of each length
    blocks: np.ndarray

    def place(self, lengths: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and whether there is a filter of its length at all."""
        at = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        count = (self.start[at + 1] - self.start[at]).astype(U64)
        return self.start[at] + (mixed >> U64(24)) % count, self.lengths[at] == lengths

    def may_hold(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        mixed = mix(hashes)
        block, known = self.place(lengths, mixed)
        bits = bits_of(mixed)
        return known & (self.blocks[block.astype(np.int64)] & bits == bits)


def build_filters(words: DataFrame) -> Filters:
    """The filters of at most ``PART`` words. Spark sets the bits; the driver receives one row
    per block."""
    counts = sorted(words.groupBy(F.length("word").alias("length")).count().toPandas()
                    .itertuples(index=False, name=None))
    lengths = np.array([n for n, _ in counts], np.int64)
    start = np.concatenate(([0], np.cumsum([-(-n // PER_BLOCK) for _, n in counts]))).astype(np.int64)
    shape = Filters(lengths, start, np.zeros(start[-1], U64))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = spelled(batch.column(0).to_pylist())
            mixed = mix(s.total)
            block, _ = shape.place(s.size, mixed)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits_of(mixed).view(np.int64))],
                                             ["block", "bits"])

    set_blocks = (words.select("word").mapInArrow(set_bits, "block long, bits long")
                  .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    shape.blocks[set_blocks["block"].to_numpy()] = set_blocks["bits"].to_numpy().view(U64)
    return shape


def probe(words: list[str], letters: np.ndarray, filters: Filters) -> Iterator[tuple[int, str]]:
    """Index of a word and an edit of it, for all edits that the filters may hold."""
    s = spelled(words)
    for a in range(0, len(s.code), STEP):
        code, power, word, place, before = (x[a:a + STEP] for x in (s.code, s.power, s.word, s.place, s.before))
        at, new = np.nonzero(letters > code[:, None])
        replaced = s.total[word[at]] + (letters[new] - code[at]) * power[at]
        found = filters.may_hold(s.size[word[at]], replaced)
        for i, letter in zip(at[found].tolist(), letters[new[found]].tolist()):
            w, p = words[word[i]], place[i]
            yield word[i], w[:p] + chr(letter) + w[p + 1:]
        # of equal letters in a row, leaving out any gives the same word
        previous = s.code[np.arange(a, a + len(code)) - 1]
        at = np.flatnonzero((place == 0) | (code != previous))
        after = s.total[word[at]] - before[at] - code[at] * power[at]
        found = filters.may_hold(s.size[word[at]] - 1, before[at] + after * U64(INVERSE))
        for i in at[found].tolist():
            w, p = words[word[i]], place[i]
            yield word[i], w[:p] + w[p + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words in ``vocabulary`` (different ``word``, with ``n``) that differ by one
    letter inserted, deleted or replaced, in both directions: word, near, near_n."""
    size = vocabulary.count()
    parts = max(1, math.ceil(size / PART))
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter != ''")
    letters = np.array(sorted(ord(r.letter) for r in used.collect()), U64)
    spread = vocabulary.repartition(max(1, math.ceil(size / TASK)), "word")
    pairs = None
    for part in range(parts):
        own = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(own))

        def generate(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(filters.value.lengths):
                    found = list(probe(batch.column(0).to_pylist(), letters, filters.value))
                    rows = pa.array([i for i, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [*[c.take(rows) for c in batch.columns], pa.array([e for _, e in found], pa.string())],
                        ["word", "n", "near"])

        maybe = spread.select("word", "n").mapInArrow(generate, "word string, n long, near string")
        exact = stored(maybe.join(own.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                       .select("word", "n", "near", "near_n"), "near-words")
        filters.destroy()
        pairs = exact if pairs is None else pairs.unionByName(exact)
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow(forms: DataFrame) -> DataFrame:
    """word, root: the end of each chain of ``forms`` (word, form). Every round doubles the
    steps taken. A form is ``RATIO`` times as common as its word, so that chains are short and
    have no loops."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(roots.join(onward, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has a column ``word`` with one row per occurrence. Words of at least
    ``least_length`` letters that occur ``least_count`` times are returned, each once: ``n`` (its
    occurrences), ``n_near`` (words that differ from it by one letter), ``form`` (the most common of
    those, then the first in code-point order, if it is at least ``ratio`` times as common),
    ``form_n`` and ``root`` (the last form when forms are followed, or the word itself).

    Null and shorter words and other columns are ignored; no words give no rows. ``ratio``
    must be above 1."""
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_best"))
    usual = -F.col("_best.n") >= ratio * F.col("n")
    judged = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("_best.near")).alias("form"), F.when(usual, -F.col("_best.n")).alias("form_n")),
        "spelling-forms")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
