"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times. The
whole part is taken for certain. The fractional parts are settled in pairs: two
documents exchange expected words at random until one of them is taken or left
for certain, so each keeps its expected number of copies while the source's sum
of words does not move. Documents are settled in hashed groups of bounded size;
the one undecided document of each group goes on to the next level of a
reduction tree, until each source has one left, which is drawn at its own
probability. A source therefore misses its target by less than one document,
and by a short one unless it has few."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.config import checkpoint_root
from lectern.llm.common import numbered, small_side, stored, word_count

MAX_REPEAT = 3          # no document is taken more often than this
GROUP_ROWS = 8192       # documents settled together in one group of the tree
FAN_IN = 1024           # groups whose undecided documents meet at the next level


def source_targets(sources: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Target words per source.

    ``sources`` has one row per source with ``source`` and ``source_size``
    (words). By code point, null last, sources weigh 1, 2, 3, 1, 2, 3 and so on,
    and share the sum of all sizes by weight. A target stops at ``max_repeat``
    times the source's size; what it leaves is shared by weight among the rest
    until no target is above its limit. Adds ``target`` (double)."""
    ranked = numbered(sources.select("source", "source_size"),
                      [F.col("source").asc_nulls_last()], "_rank")
    w = (ranked.withColumn("_w", (F.col("_rank") % 3 + 1).cast("double"))
         .withColumn("_cap", F.col("source_size").cast("double") * max_repeat)
         .select("source", "source_size", "_w", "_cap").checkpoint(eager=True))
    total = float(w.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        at_cap = F.col("_w") * F.lit(rate) > F.col("_cap")
        capped, weight, n = w.agg(F.sum(F.when(at_cap, F.col("_cap")).otherwise(0.0)),
                                  F.sum(F.when(at_cap, 0.0).otherwise(F.col("_w"))),
                                  F.count_if(at_cap)).first()
        if n == full or not weight:
            break
        # the rate only grows, so a source at its limit stays there
        rate, full = (total - capped) / weight, n
    return w.select("source", "source_size",
                    F.least(F.col("_w") * F.lit(rate), F.col("_cap")).alias("target"))


def _draw(a: int, b: int) -> float:
    """A number in [0, 1) that depends on two row hashes only, so reruns agree."""
    x = (a * 0x9E3779B97F4A7C15 + b * 0xC2B2AE3D27D4EB4F) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    return ((x ^ (x >> 31)) >> 11) / 2.0 ** 53


def settle(sizes: list[int], shares: list[float], ties: list[int]) -> list[float]:
    """Move expected words between documents, given largest first, until at most
    one share in (0, 1) is left. The sum of size * share stays, and each share
    keeps its expectation.

    In a pair the longer document stays undecided, so a very long one would last
    to the end and miss the target by its whole length. The longer half is
    therefore paired with all documents behind it together, which share the words
    that it gives or takes; the shorter half is settled two by two."""
    out = list(shares)
    unsettled = [i for i, p in enumerate(out) if 0.0 < p < 1.0]
    # words, lowest and highest share of the documents behind each one
    behind, words, low, high = [], 0, 1.0, 0.0
    for i in reversed(unsettled):
        behind.append((words, low, high))
        words, low, high = words + sizes[i], min(low, out[i]), max(high, out[i])
    behind.reverse()
    moved, kept, half = 0.0, [], len(unsettled) // 2    # moved: gain of every share behind
    for i, (words, low, high) in zip(unsettled[:half], behind):
        p = out[i] + moved
        up, down = (1 - p) * sizes[i] / words, p * sizes[i] / words
        if low + moved - up < 0 or high + moved + down > 1:
            out[i] = p                          # too long for the others to make up for it
            kept.append(i)
        elif _draw(ties[i], 0) < p:
            out[i], moved = 1.0, moved - up
        else:
            out[i], moved = 0.0, moved + down
    for i in unsettled[half:]:
        out[i] = _snapped(out[i] + moved)
    left = -1
    for i in kept + unsettled[half:]:
        p = out[i]
        if not 0.0 < p < 1.0:
            continue
        if left < 0:
            left = i
            continue
        si, sj, q = sizes[i], sizes[left], out[left]
        up = min((1 - p) * si, q * sj)          # words i can take from the other
        down = min(p * si, (1 - q) * sj)        # words i can give to the other
        if _draw(ties[i], ties[left]) * (up + down) < down:
            p, q = (1.0, q - up / sj) if (1 - p) * si <= q * sj else (p + up / si, 0.0)
        else:
            p, q = (0.0, q + down / sj) if p * si <= (1 - q) * sj else (p - down / si, 1.0)
        out[i], out[left] = p, q = _snapped(p), _snapped(q)
        if not 0.0 < q < 1.0:
            left = i if 0.0 < p < 1.0 else -1
    return out


def _snapped(p: float) -> float:
    """0 or 1 for a share that only rounding errors keep from it."""
    return 0.0 if p < 1e-12 else 1.0 if p > 1 - 1e-12 else p


def _settle_group(t: pa.Table) -> pa.Table:
    t = t.sort_by([("size", "descending"), ("_tie", "ascending")])
    p = settle(t["size"].to_pylist(), t["_share"].to_pylist(), t["_tie"].to_pylist())
    return t.set_column(t.schema.get_field_index("_share"), "_share", pa.array(p, pa.float64()))


def mix(docs: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Size is
    the number of words; a null or empty text has size 0 and is never taken.
    Rows that repeat are separate documents; a null source is a source of its
    own; an empty table gives an empty result. Returns one row per row of
    ``docs``: doc_id, source, text_hash, size, source_size, target (of the
    source), copies (0 to ``max_repeat``)."""
    checkpoint_root(docs.sparkSession)
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                               word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             max_repeat)
    n = sized.count()
    leaves = max(1, math.ceil(n / GROUP_ROWS))
    t = targets.select(F.col("source").alias("_s"), "source_size", "target")
    rate = F.when(F.col("size") > 0, F.least(F.col("target") / F.nullif("source_size", F.lit(0)),
                                             F.lit(float(max_repeat)))).otherwise(0.0)
    tie = F.xxhash64("doc_id", "text_hash", "size")
    rows = (sized.join(t, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("_rate", rate).withColumn("copies", F.floor("_rate"))
            .withColumn("_share", F.col("_rate") - F.col("copies")).drop("_rate")
            .withColumn("_tie", tie).withColumn("_leaf", F.pmod("_tie", F.lit(leaves))))
    open_share = (F.col("_share") > 0) & (F.col("_share") < 1)
    settled = []
    while True:
        rows = (rows.groupBy("source", "_leaf").applyInArrow(_settle_group, rows.schema)
                .checkpoint(eager=True))
        if leaves == 1:
            break
        settled.append(rows.where(~open_share))
        leaves = math.ceil(leaves / FAN_IN)
        rows = rows.where(open_share).withColumn("_leaf", F.pmod("_leaf", F.lit(leaves)))
    # the last document of a source: taken with the probability it still has
    drawn = F.pmod(F.xxhash64("_tie", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    settled.append(rows.withColumn("_share", F.when(open_share, F.when(
        drawn < F.col("_share"), 1.0).otherwise(0.0)).otherwise(F.col("_share"))))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "text_hash", "size", "source_size", "target",
                      (F.col("copies") + F.col("_share")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``: each row as
    often as ``mix`` takes it. Of rows that repeat the same id, source and text, one
    stands for all: it is taken as often as they are together."""
    plan = stored(mix(docs, max_repeat).select(
        F.xxhash64("doc_id", "source", "text_hash").alias("_key"), F.col("copies").cast("int").alias("_copies")),
        "mix-plan")
    again = stored(plan.groupBy("_key").count().where("count > 1").select("_key"), "mix-repeated")
    key = F.xxhash64("doc_id", "source", F.xxhash64("text"))
    rows = docs.select(F.struct("*").alias("_doc"), key.alias("_key"))
    if not again.isEmpty():
        again = small_side(again)
        rows = rows.join(again, "_key", "left_anti").unionByName(
            rows.join(again, "_key", "left_semi").dropDuplicates(["_key"]))
    packed = rows.join(small_side(stored(plan.where("_copies > 0"), "mix-taken")), "_key")
    return (packed.select(F.explode(F.array_repeat("_doc", F.col("_copies"))).alias("_doc"))
            .select("_doc.*"))
