"""Quality rules: simple counts, and the perplexity of an n-gram language model.

The model predicts each character from the five before it. Spark counts in how many
documents each n-gram occurs, over all that pass the simple rules, copies once, and
modified Kneser-Ney smoothing turns the counts into log-probabilities. An n-gram that
only rejected documents have is in the table too, with what its shorter contexts give.
Every n-gram has a second log-probability for the documents that were counted, with one
of them left out, so no document vouches for itself.

The n-grams are stored by hash in sorted arrays and cut into shards of bounded size;
every shard visits all documents and adds up the log-probabilities that it knows. A
document is rejected when its perplexity lies outside the band of its language: too high
for text, or so low that it only repeats what others say."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import small_side, stored
from lectern.llm.words import (SPACE, U64, WINDOW, among, in_order, mix, repeats, small_batches,
                               split_lines, split_words, text_bytes, windows)

ORDER = 6                       # characters in an n-gram; they fit into two longs
HELD = 1 << 19                  # counts that a task adds up before it sends them on
SHARD = 1 << 22                 # n-grams in a shard: 64 MB
BATCH = 1 << 19                 # bytes of text at once: the arrays beside them take 90 times as much
BAND = 3.0                      # quartile distances outside the middle half that are still normal
BELOW = 2                       # times as far on the side of low perplexity: members of large groups of
                                # near-copies are easy to predict, and which of them to keep is not decided here
LEAST = 0.25                    # log-probability a character that is normal on either side at least
SPREAD = 3.0                    # added to that, over the square root of a text's length: the mean of few
                                # characters strays further
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, lines with a word that repeat an
    earlier line, and words in 5-word windows that the text holds twice or more."""
    w = split_words(texts)
    n = len(w.offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[w.offsets[1:]] - total[w.offsets[:-1]]

    lines = split_lines(w.data, w.offsets)
    solid = np.searchsorted(w.begin, lines.end) > np.searchsorted(w.begin, lines.begin)
    _, again = repeats(lines.text[solid], lines.hashes[solid])
    h, at = windows(w)
    text = np.searchsorted(w.first, at, side="right") - 1
    twice, _ = repeats(text, h)
    cover = np.zeros(len(w.hashes) + 1, np.int64)
    cover[at[twice]] += 1           # each window begins at a place of its own
    cover[at[twice] + WINDOW] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    return {"n_words": np.diff(w.first),
            "word_chars": per_text(~among(w.data, SPACE) & ((w.data & 0xC0) != 0x80)),
            "n_symbols": per_text(among(w.data, SYMBOLS)),
            "n_dup_lines": np.bincount(lines.text[solid][again], minlength=n),
            "n_repeat_words": covered[w.first[1:]] - covered[w.first[:-1]]}


def reference(c: dict[str, np.ndarray] | dict[str, Column]) -> np.ndarray | Column:
    """Which texts the model and the bands learn from: those that pass the base rules and hold at
    most one symbol in a hundred characters."""
    return ((c["n_words"] >= MIN_WORDS) & (100 * c["n_symbols"] <= c["word_chars"])
            & (100 * c["n_repeat_words"] <= MAX_REPEAT_PERCENT * c["n_words"]))


def char_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``ORDER``-character windows within a text, the index of each
    window's text, and all code points with the index of each window's first one."""
    data, offsets = text_bytes(texts)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))    # code points before each byte
    size = np.diff(starts[offsets])
    text = np.repeat(np.arange(len(size)), size)
    n = max(0, len(code) - ORDER + 1)
    total = np.zeros(n, U64)
    for k in range(ORDER):
        total = total * U64(0x9E3779B97F4A7C15) + code[k:n + k].astype(U64)
    at = np.flatnonzero(text[:n] == text[ORDER - 1:]) if n else np.zeros(0, np.int64)
    return mix(total[at]), text[at], at


def count_grams(docs: DataFrame) -> DataFrame:
    """gram, c: in how many of the reference texts among ``docs`` each n-gram of any text
    occurs."""
    places, mask = (42, 21, 0), (1 << 21) - 1       # of three characters in a long

    def added(h: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> pa.RecordBatch:
        order = in_order(h)
        first = np.flatnonzero(np.concatenate(([True], np.diff(h[order]) != 0))[:len(h)])
        c = np.add.reduceat(c[order], first) if len(h) else c
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a[order[first]], b[order[first]], c)], ["a", "b", "c"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, 0, BATCH):
            texts = batch.column(0)
            learned = reference(base_counts(texts))
            h, text, at = char_grams(texts)
            order = in_order(h)             # within an n-gram, text by text
            h, text = h[order], text[order]
            new = np.concatenate(([True], h[1:] != h[:-1]))[:len(h)]
            first = np.flatnonzero(new)
            new[1:] |= text[1:] != text[:-1]
            c = np.add.reduceat((new & learned[text]).astype(np.int64), first) if len(h) else first
            code = np.frombuffer(text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
            begin = at[order[first]]
            a, b = (sum(code[begin + k + i].astype(np.int64) << place for i, place in enumerate(places)) for k in (0, 3))
            held.append((h[first], a, b, c))
            size += len(first)
            if size >= HELD:
                yield added(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield added(*map(np.concatenate, zip(*held)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.stack([(batch.column(k).to_numpy() >> place) & mask for k in (0, 1) for place in places], 1)
            whole = code.astype("<u4").tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole[i:i + ORDER] for i in range(0, len(whole), ORDER)], pa.string()), batch.column(2)],
                ["gram", "c"])

    return (docs.select("text").mapInArrow(count, "a long, b long, c long").groupBy("a", "b")
            .agg(F.sum("c").alias("c")).mapInArrow(spell, "gram string, c long"))


def different_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with each text once: of exact copies the one of the smallest doc_id."""
    copied = (docs.groupBy(F.xxhash64("text").alias("_hash")).agg(F.min("doc_id").alias("_first"),
                                                                  F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return (docs.join(small_side(stored(copied, "copied-texts")), F.xxhash64("text") == F.col("_hash"), "left")
            .where("_first is null or doc_id = _first").select(*docs.columns))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """gram, logp, own: the log-probability of each n-gram's last character after the
    others, by interpolated modified Kneser-Ney smoothing, and the same for a text that was
    counted, with its own mention left out. Below the highest order an n-gram counts once for
    each different character before it. After a context that was never counted, the shorter
    context decides."""
    levels = [counts]
    for _ in range(ORDER - 1):
        levels.append(stored(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                             .agg(F.count_if(F.col("c") > 0).alias("c")), "kneser-ney"))
    lower = None
    for k, level in enumerate(reversed(levels), 1):
        n1, n2, n3, n4, kinds = level.agg(*[F.count_if(F.col("c") == i) for i in (1, 2, 3, 4)],
                                          F.count(F.lit(1))).first()
        y = n1 / (n1 + 2 * n2) if n1 else 0.0
        # small tables can give a discount of nothing, which would leave no room for other characters
        d1, d2, d3 = (d if 0 < (d := i - (i + 1) * y * b / a if a else 0.0) else 0.5 * i
                      for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))

        def discount(c: Column) -> Column:
            return F.when(c <= 0, 0.0).when(c == 1, d1).when(c == 2, d2).otherwise(d3)

        def smoothed(c: Column, total: Column, saved: Column, base: Column) -> Column:
            return F.when(total > 0, (c - discount(c) + saved * base) / total).otherwise(base)

        # one row per character that follows the context
        same = Window.partitionBy(F.substring("gram", 1, k - 1))
        c, total, saved = F.col("c"), F.col("total"), F.col("saved")
        level = level.withColumn("total", F.sum(c).over(same)).withColumn("saved", F.sum(discount(c)).over(same))
        if lower is None:
            base = base_own = F.lit(1.0 / (kinds + 1))
        else:
            level = level.withColumn("tail", F.expr("substring(gram, 2)")).join(
                lower.select(F.col("gram").alias("tail"), F.col("p").alias("base"),
                             F.col("own").alias("base_own")), "tail")
            # only the last mention of an n-gram takes one from its shorter form
            base, base_own = F.col("base"), F.when(c == 1, F.col("base_own")).otherwise(F.col("base"))
        p = smoothed(c, total, saved, base)
        own = smoothed(c - 1, total - 1, saved - discount(c) + discount(c - 1), base_own)
        lower = level.select("gram", p.alias("p"), F.when(c > 0, own).otherwise(p).alias("own"))
    return lower.select("gram", F.log("p").alias("logp"), F.log("own").alias("own"))


def hashed(model: DataFrame, shards: int) -> DataFrame:
    """hash, logp, own, shard of every n-gram."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, _, _ = char_grams(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), batch.column(1).cast(pa.float32()), batch.column(2).cast(pa.float32()),
                 pa.array((h % U64(shards)).astype(np.int64))], ["hash", "logp", "own", "shard"])

    return model.mapInArrow(build, "hash long, logp float, own float, shard long")


def score(docs: DataFrame) -> DataFrame:
    """Every row's base counts and mean log-probability per character. Adds to doc_id
    and lang: text_hash, the base counts, ``grams`` (the text's n-grams) and ``logp`` (null
    without one)."""
    spark = docs.sparkSession
    model = stored(kneser_ney(stored(count_grams(different_texts(docs.select("doc_id", "text"))), "grams")), "gram-model")
    shards = max(1, math.ceil(model.count() / SHARD))
    table = stored(hashed(model, shards), "gram-hashes")
    names = [c.split()[0] for c in BASE.split(", ")]
    kind = f"doc_id long, lang string, text_hash long, {BASE}, total double, own double, grams long"

    def with_shard(shard: int) -> DataFrame:
        part = table.where(F.col("shard") == shard).select("hash", "logp", "own").toArrow()
        h = part["hash"].to_numpy().view(U64)
        order = np.argsort(h)
        arrays = spark.sparkContext.broadcast(
            (h[order], part["logp"].to_numpy()[order], part["own"].to_numpy()[order]))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, logp, own = arrays.value
            for batch in small_batches(batches, 3, BATCH):
                n = batch.num_rows
                h, text, _ = char_grams(batch.column(3))
                if shards > 1:
                    here = h % U64(shards) == U64(shard)
                    h, text = h[here], text[here]
                order = in_order(h)         # neighbouring lookups then stay close in the arrays
                text = text[order]
                at = np.searchsorted(keys, h[order])
                # the base counts come with the first shard
                base = (base_counts(batch.column(3)) if shard == 0 else dict.fromkeys(names, np.zeros(n, np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *[pa.array(base[c], pa.int64()) for c in names],
                     pa.array(np.bincount(text, logp[at], n), pa.float64()),
                     pa.array(np.bincount(text, own[at], n), pa.float64()),
                     pa.array(np.bincount(text, minlength=n), pa.int64())],
                    [c.split()[0] for c in kind.split(", ")])

        return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                           F.xxhash64("text").alias("text_hash"), "text").mapInArrow(add, kind)

    parts = with_shard(0)
    for shard in range(1, shards):
        parts = parts.unionByName(with_shard(shard))
    # the shards' sums of a row meet by its id and text; rows that repeat stay apart
    whole = parts.groupBy("doc_id", "lang", "text_hash").agg(
        *[F.max(c).alias(c) for c in names], F.sum("total").alias("total"), F.sum("own").alias("own"),
        F.sum("grams").alias("grams"), (F.count(F.lit(1)) / shards).cast("int").alias("_copies"))
    total = F.when(reference({c: F.col(c) for c in names}), F.col("own")).otherwise(F.col("total"))
    return (whole.withColumn("logp", total / F.nullif("grams", F.lit(0)))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .drop("total", "own", "_copies", "_copy"))


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Which documents to keep by the base rules and their perplexity.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. A null text is
    empty, and fails the base rules like every text of fewer than ``MIN_WORDS`` words.
    A null lang is a language of its own. A language's band comes from its different
    reference texts, so neither copies nor junk move it; a language without any is held
    against those of all languages. Rows that repeat are judged each; an empty table
    gives no rows. Returns doc_id, the base counts, base_failed, kept, lang,
    text_hash and perplexity (per character; null for texts shorter than an n-gram)."""
    scored = stored(score(docs), "quality-scores")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    names = [c.split()[0] for c in BASE.split(", ")]
    learned = (scored.where(reference({c: F.col(c) for c in names}))
               .groupBy("lang", "text_hash").agg(F.min("logp").alias("logp")))
    quartiles = F.percentile_approx("logp", [0.25, 0.75], 10000)
    quarters = learned.groupBy(F.col("lang").alias("_lang")).agg(quartiles.alias("own"))
    common = F.lit(learned.agg(quartiles).first()[0]).cast("array<double>")
    q = F.coalesce("own", common)
    wide = F.greatest(F.lit(band) * (q[1] - q[0]), F.lit(LEAST)) + SPREAD / F.sqrt(F.greatest("grams", F.lit(1)))
    # without any text to learn from, the base rules decide alone
    normal = F.coalesce(F.col("logp").between(q[0] - wide, q[1] + BELOW * wide), F.lit(True))
    return (scored.join(quarters, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & normal).alias("kept"),
                    "lang", "text_hash", F.exp(-F.col("logp")).alias("perplexity")))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that ``judge_quality`` rejects."""
    bad = judge_quality(docs).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), F.col("text_hash").alias("_hash"))
    bad = small_side(stored(bad.distinct(), "quality-rejected"))
    return docs.join(bad, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
                     & F.col("lang").cast("string").eqNullSafe(F.col("_lang"))
                     & (F.xxhash64("text") == F.col("_hash")), "left_anti")
