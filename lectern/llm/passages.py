"""Passages that several documents share, word for word or nearly so.

A passage is found by min-hash signatures of its shingles. The subsequences of a
text that have their minimum at the same place form one compact window: these are
the nodes of the Cartesian tree over the text's hashes, and only those wide enough to
hold a passage matter, about two per passage length. Windows of different documents
with the same minimum are joined under several hash functions; where their windows
overlap, the two texts are compared shingle by shingle.

Each window is compared with the one of the smallest doc_id, not with all others:
of a passage in many documents, one stays and the rest point to it. That document may
share only a part of the passage. So where a comparison finds nothing and there are
other documents, all windows of the signature are searched again by the hashes of
whole passages of the least length: who has the same one surely shares it. Texts that are
the same from end to end are one passage, and only the first of them is searched."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.config import checkpoint_root
from lectern.llm.common import small_side, stored, word_count
from lectern.llm.words import U64, WINDOW, mix, small_batches, split_words, windows

PASSAGE = 50                    # words in the shortest passage
HASHES = 4                      # hash functions; a passage at the least similarity meets in one of
                                # them with probability 1 - 0.2 ** 4
PERCENT = 80                    # Jaccard similarity of the shingles of two passages
GRID = 64                       # spans to compare begin and end on multiples of this


def compact_windows(h: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Place, first and last index of every window at least ``width`` wide in which one
    hash is the smallest (the leftmost one of equals). ``first``: index of each text's
    first hash, one more at the end."""
    n = len(h) - width + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none
    # the smallest hash of every stretch of ``width``, with its place in the low bits
    low = U64((1 << 26) - 1)
    ranked = (h & ~low) | np.arange(len(h), dtype=U64)
    least, span = ranked, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places = np.unique((least[text[:n] == text[width - 1:]] & low).astype(np.int64))
    # the next smaller hash on either side is one of these places too
    begin, end = first[text[places]].tolist(), (first[text[places] + 1] - 1).tolist()
    value, at, stack = ranked[places].tolist(), places.tolist(), []
    for i, v in enumerate(value):
        while stack and (at[stack[-1]] < begin[i] or value[stack[-1]] > v):
            top = stack.pop()
            if at[top] >= begin[i]:
                end[top] = at[i] - 1
        if stack:
            begin_i = at[stack[-1]] + 1
            begin[i] = max(begin[i], begin_i)
        stack.append(i)
    return places, np.array(begin, np.int64), np.array(end, np.int64)


def matching_runs(hit: np.ndarray, shortest: int, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Stretches (first, last) of at least ``shortest`` places where so many are hits that
    two passages of this length reach the similarity."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    runs = []                   # first, last, hits
    for a, b in zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()):
        run = (a, b, b - a + 1)
        while runs:
            p = runs[-1]
            joined = (p[0], run[1], p[2] + run[2])
            size = joined[1] - joined[0] + 1
            if joined[2] * 100 < percent * (2 * size - joined[2]):
                break
            runs.pop()
            run = joined
        runs.append(run)
    return [(a, b) for a, b, _ in runs if b - a + 1 >= shortest]


def shared_passages(docs: DataFrame) -> DataFrame:
    """Every passage of at least ``PASSAGE`` words that a document with a smaller doc_id
    has too: doc_id, start_word, end_word (behind the last), source_doc_id (that document),
    text_hash (of the document's text).

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are compared with A-Z
    lower-cased. Null, empty and short texts have no passages. Rows without a doc_id take
    no part, and neither do repetitions within one document or among rows of one doc_id.
    A passage with several sources may be listed for each; an empty table gives no rows."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").where(
        "doc_id is not null")
    sizes = stored(docs.select("doc_id", "text_hash", word_count(F.col("text")).alias("n"))
                   .where(F.col("n") >= PASSAGE), "passages-sizes")
    first = sizes.groupBy("text_hash", "n").agg(F.min("doc_id").alias("source_doc_id"))
    copies = stored(sizes.join(first, ["text_hash", "n"]).where("doc_id > source_doc_id")
                    .selectExpr("doc_id", "0L start_word", "n end_word", "source_doc_id", "text_hash"),
                    "passages-copies")
    different = docs.join(small_side(copies), ["doc_id", "text_hash"], "left_anti")
    width = PASSAGE - WINDOW + 1
    kind = "sig long, doc_id long, c int, l int, r int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words = split_words(batch.column(1), fold_case=True)
            h, at = windows(words)
            first = np.searchsorted(at, words.first)
            text = np.searchsorted(words.first, at, side="right") - 1
            ids = batch.column(0).to_numpy()
            for k in range(HASHES):
                spread = mix(h + U64(k * 2 + 1))
                c, l, r = compact_windows(spread, first, width)
                start = first[text[c]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spread[c].view(np.int64)),
                     pa.array(ids[text[c]]), *[pa.array((x - start).astype(np.int32)) for x in (c, l, r)]],
                    ["sig", "doc_id", "c", "l", "r"])

    # windows that meet others; ``more``: there is another document to compare with
    same = Window.partitionBy("sig").orderBy("doc_id", "c", "l", "r")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = stored(different.select("doc_id", "text").mapInArrow(cut, kind)
                   .withColumn("s", F.first(F.struct("doc_id", "c", "l", "r")).over(whole))
                   .withColumn("last", F.last("doc_id").over(whole))
                   .withColumn("more", F.coalesce(F.lag("doc_id").over(same) > F.col("s.doc_id"), F.lit(False)))
                   .where("last > s.doc_id").drop("last"), "passages-alike")
    found = stored(_compared(different, alike), "passages-found")

    covered = found.groupBy("doc_id", "source_doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))
    missed = (alike.where("more").withColumn("source_doc_id", F.col("s.doc_id"))
              .join(covered, ["doc_id", "source_doc_id"], "left")
              .where(~F.coalesce(F.exists("spans", lambda x: F.col("c").between(x.start_word, x.end_word - WINDOW)),
                                 F.lit(False)))
              .select("sig", "doc_id", "c"))
    missed = stored(missed.distinct(), "passages-missed")
    again = (alike.select("sig", "doc_id", "c", "l", "r")
             .join(small_side(stored(missed.select("sig").distinct(), "passages-signatures")), "sig", "left_semi")
             .join(missed.withColumn("open", F.lit(True)), ["sig", "doc_id", "c"], "left")
             .groupBy("doc_id").agg(F.collect_set(F.struct(
                 "c", "l", "r", F.coalesce("open", F.lit(False)).alias("open"))).alias("windows")))

    def whole_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 1 << 20):
            words = split_words(batch.column(1), fold_case=True)
            h, at = windows(words, PASSAGE)
            first = np.searchsorted(at, words.first)
            out = []
            for i, near in enumerate(batch.column(2).to_pylist()):
                own = h[first[i]:first[i + 1]]
                n = len(own)
                left, right, searched = np.full(n, n + width), np.full(n, -1), np.zeros(n, bool)
                for w in near:          # the passages that hold the window's smallest hash
                    span = slice(max(w["l"], w["c"] - width + 1), min(w["c"], w["r"] - width + 1) + 1)
                    left[span] = np.minimum(left[span], w["l"])
                    right[span] = np.maximum(right[span], w["r"])
                    searched[span] |= w["open"]
                c = np.flatnonzero(right >= 0)
                out.append((own[c].view(np.int64), np.full(len(c), batch.column(0)[i].as_py()), c, left[c],
                            right[c], searched[c]))
            if out:
                sig, ids, *places, searched = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sig), pa.array(ids), *[pa.array(x.astype(np.int32)) for x in places],
                     pa.array(searched)], ["sig", "doc_id", "c", "l", "r", "open"])

    # the windows may be many, so texts go to them; the ids alone keep the other texts where they are
    again = stored(again, "passages-again")
    second = (different.join(small_side(stored(again.select("doc_id"), "passages-open")), "doc_id", "left_semi")
              .join(again, "doc_id")
              .select("doc_id", "text", "windows").mapInArrow(whole_passages, f"{kind}, open boolean")
              .withColumn("s", F.min(F.struct("doc_id", "c", "l", "r")).over(Window.partitionBy("sig")))
              .where("open"))
    # both searches may find a passage, one of them only a part of it
    pair = Window.partitionBy("doc_id", "source_doc_id", "text_hash").orderBy("start_word", F.desc("end_word"))
    reach = F.max("end_word").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    return (found.unionByName(_compared(different, second)).unionByName(copies).withColumn("_reach", reach)
            .where("_reach is null or end_word > _reach").drop("_reach"))


def _compared(docs: DataFrame, alike: DataFrame) -> DataFrame:
    """The passages that documents share around windows (doc_id, c, l, r) and their
    partners ``s``: c is the place of the same hash in both, l and r end the windows."""
    width = PASSAGE - WINDOW + 1
    met = (alike.where("doc_id > s.doc_id")
           .withColumn("left", F.least(F.expr("c - l"), F.expr("s.c - s.l")))
           .withColumn("right", F.least(F.expr("r - c"), F.expr("s.r - s.c")))
           .where(F.col("left") + F.col("right") + 1 >= width)
           .selectExpr("doc_id", "s.doc_id source_doc_id", "c - left a", "c + right b",
                       "s.c - left sa", "s.c + right sb"))
    # stretches of overlapping windows between two documents
    pair = Window.partitionBy("doc_id", "source_doc_id").orderBy("a", "b", "sa", "sb")
    reach = F.max("b").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    parts = (met.withColumn("new", F.coalesce(F.col("a") > reach, F.lit(True)).cast("int"))
             .withColumn("part", F.sum("new").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("doc_id", "source_doc_id", "part")
             .agg(F.min("a").alias("a"), F.max("b").alias("b"),
                  F.min("sa").alias("sa"), F.max("sb").alias("sb")))
    grid = {c: f"cast(floor({c} / {GRID}) * {GRID} as int) {c}" for c in ("a", "sa")}
    grid |= {c: f"cast(ceil(({c} + 1) / {GRID}) * {GRID} as int) {c}" for c in ("b", "sb")}
    parts = stored(parts.selectExpr("doc_id", "source_doc_id", *grid.values()).distinct(), "passages-parts")

    spans = (parts.selectExpr("doc_id", "a", "b").unionByName(
        parts.selectExpr("source_doc_id doc_id", "sa a", "sb b")).distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans")))

    # half of each hash is enough here: a chance hit is one place of the many in a passage
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            words = split_words(batch.column(2), fold_case=True)
            h, at = windows(words)
            first = np.searchsorted(at, words.first)
            rows = [(i, s["a"], s["b"], h[first[i] + s["a"]:min(first[i] + s["b"], first[i + 1])])
                    for i, found in enumerate(batch.column(3).to_pylist()) for s in found]
            at, a, b, keys = zip(*rows) if rows else ((), (), (), ())
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(a, pa.int32()),
                 pa.array(b, pa.int32()), pa.array([x.astype(np.uint32).tobytes() for x in keys], pa.binary())],
                ["doc_id", "text_hash", "a", "b", "keys"])

    texts = stored(docs.join(small_side(stored(spans, "passages-spans")), "doc_id")
                   .select("doc_id", "text_hash", "text", "spans")
                   .mapInArrow(shingled, "doc_id long, text_hash long, a int, b int, keys binary"),
                   "passages-texts")
    both = (parts.join(texts, ["doc_id", "a", "b"])
            .join(texts.select(F.col("doc_id").alias("source_doc_id"), F.col("a").alias("sa"),
                               F.col("b").alias("sb"), F.col("keys").alias("source_keys")),
                  ["source_doc_id", "sa", "sb"])
            .select("doc_id", "source_doc_id", "text_hash", "a", "keys", "source_keys"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (a, own, other) in enumerate(zip(*[batch.column(c).to_pylist() for c in (3, 4, 5)])):
                hit = np.isin(np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32))
                found += [(i, a + x, a + y + WINDOW) for x, y in matching_runs(hit, width)]
            at, start, end = (pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), (), ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), start, end, batch.column(1).take(at), batch.column(2).take(at)],
                ["doc_id", "start_word", "end_word", "source_doc_id", "text_hash"])

    return both.mapInArrow(compare, "doc_id long, start_word long, end_word long, "
                                    "source_doc_id long, text_hash long")


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id has too.

    Every column stays; ``n_chars``, if there is one, is counted anew for changed texts.
    A document of which nothing is left goes; documents without shared passages are
    returned as they are, as are rows without text or doc_id."""
    spans = (shared_passages(docs).select("doc_id", "text_hash", "start_word", "end_word").distinct()
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(
                 F.struct("start_word", "end_word"))).alias("_spans"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_spans"))
    spans = small_side(stored(spans, "passages-cuts"))
    joined = docs.join(spans, (F.col("doc_id").cast("long") == F.col("_id"))
                       & (F.xxhash64("text") == F.col("_hash")), "left").drop("_id", "_hash")
    names = docs.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            marked = batch.column(len(names))
            rows = np.flatnonzero(marked.is_valid().to_numpy(zero_copy_only=False))
            texts = batch.column(place).to_pylist() if len(rows) else []
            gone = []
            for i in rows.tolist():
                words = split_words(pa.array([texts[i]]))
                data, kept, at = words.data.tobytes(), [], 0
                for span in marked[i].as_py():
                    begin = int(words.begin[span["start_word"]])
                    end = span["end_word"]
                    kept.append(data[at:max(at, begin)])
                    at = max(at, int(words.begin[end]) if end < len(words.begin) else len(data))
                texts[i] = b"".join([*kept, data[at:]]).decode()
                if not texts[i].strip():
                    gone.append(i)
            columns = batch.columns[:-1]
            if len(rows):
                columns[place] = pa.array(texts, batch.schema.field(place).type)
            out = pa.RecordBatch.from_arrays(columns, names)
            if gone:
                stays = np.ones(batch.num_rows, bool)
                stays[gone] = False
                out = out.filter(pa.array(stays))
            yield out

    out = joined.mapInArrow(cut, docs.schema)
    if "n_chars" in names:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*names)
    return out
