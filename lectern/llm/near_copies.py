"""Near-copies of documents: an exact Jaccard join on word shingles.

The join is a blocked sparse matrix product. Rows are documents, columns are
shingles, and the product of the matrix with its transpose holds the overlap of
every two documents. Shuffling by column finds the entries that aren't zero. Sizes
bound what has to be multiplied:

* A document's shingles are sorted rare first. Two documents that are similar
  enough share one among the first ``n - ceil(0.8 n) + 1`` of each, so only these
  columns are expanded.
* A shared column at places p and q leaves at most ``min(n - p, m - q)`` shingles
  to share, and the sizes n and m say how many are needed. Pairs below that are
  discarded before their overlap is counted.
* Overlaps are counted in blocks of the product, over the expanded columns first. Pairs
  that these leave too far from the count they need are discarded; only the others are
  counted over all columns.

Texts with the same set of shingles are one row. Groups of many near-copies would
still give every pair of their members, so the product runs twice: first each
column's documents against its most central one, then, with the groups found so
far, only pairs that lie in different groups. No link between groups is lost, and
links inside a group would not change the result."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.config import checkpoint_root
from lectern.llm.common import small_side, stored
from lectern.llm.words import U64, mix, shingles, small_batches, split_words
from lectern.operators.graph import linked_components

SLOTS = 1 << 20                 # counters for how common a shingle is: 4 MB at any size
CHUNK = 1 << 12                 # counters per row on the way to their sum
BLOCK = 1 << 20                 # entries of the right matrix in a block of the product


def common_counts(docs: DataFrame) -> np.ndarray:
    """How often each of ``SLOTS`` hash slots is hit by the documents' shingles.
    The result has a fixed size and only decides the order of shingles, so slots
    that several shingles share cost time, not links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        total = np.zeros(SLOTS, np.int64)
        for batch in small_batches(batches, 0):
            _, h = shingles(split_words(batch.column(0), fold_case=True))
            total += np.bincount((h & U64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        rows = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(rows)), pa.int64()),
             pa.array(np.full(len(rows), TaskContext.get().partitionId() % 1024), pa.int64()),
             pa.array([r.tobytes() for r in rows], pa.binary())], ["chunk", "part", "counts"])

    def add(t: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.int64)
        for r in t["counts"]:
            total += np.frombuffer(r.as_py(), np.int64)
        return t.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    kind = "chunk long, part long, counts binary"
    rows = (docs.select("text").mapInArrow(count, kind)
            .groupBy("chunk", "part").applyInArrow(add, kind)     # at most 1024 rows a chunk
            .groupBy("chunk").applyInArrow(add, kind).collect())
    out = np.zeros(SLOTS, np.int64)
    for r in rows:
        out[r.chunk * CHUNK:(r.chunk + 1) * CHUNK] = np.frombuffer(r.counts, np.int64)
    return out


def rare_first(counts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from shingle hashes to sort keys: the top six bits order by how common
    a shingle is, the others tell shingles apart."""
    level = np.ceil(np.log2(counts + 1)).astype(U64) << U64(58)
    return lambda h: level[(h & U64(SLOTS - 1)).astype(np.int64)] | (h >> U64(6))


def shingle_sets(docs: DataFrame, counts, percent: int, whole: bool) -> DataFrame:
    """Each document's set beside the columns of ``docs`` other than text: n (its size),
    s1 and s2 (hashes of the set), and ``keys``, rare shingles first: all, or the part
    that a similar document must share. ``counts`` is the broadcast result of
    ``common_counts``."""
    beside = docs.drop("text").schema
    kind = ", ".join([f"{c.name} {c.dataType.simpleString()}" for c in beside]
                     + ["n long, s1 long, s2 long, keys array<long>"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = rare_first(counts.value)
        for batch in small_batches(batches, 0):
            text, keys = shingles(split_words(batch.column(0), fold_case=True), key=key)
            n = np.bincount(text, minlength=batch.num_rows)
            first = np.concatenate(([0], np.cumsum(n)))
            s1, s2 = np.zeros(len(n), U64), np.zeros(len(n), U64)
            some = np.flatnonzero(n)
            if len(some):
                s1[some] = np.add.reduceat(mix(keys), first[some])
                s2[some] = np.bitwise_xor.reduceat(mix(keys + U64(1)), first[some])
            if not whole:
                take = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                place = np.arange(len(keys)) - first[text]
                keys, first = keys[place < take[text]], np.concatenate(([0], np.cumsum(take)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(n, pa.int64()), pa.array(s1.view(np.int64)),
                 pa.array(s2.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys.view(np.int64)))],
                [*beside.names, "n", "s1", "s2", "keys"])

    return docs.select("text", *beside.names).mapInArrow(build, kind)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Fewest shared shingles that link sets of sizes n and m."""
    return F.ceil((n + m) * F.lit(percent) / F.lit(100 + percent))


def _possible(percent: int) -> Column:
    """Whether rows a and b of one column can still reach the overlap that they need."""
    rest = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return rest >= _needed(F.col("a.n"), F.col("b.n"), percent)


def _size_bin(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.05)))


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents that links of similarity ``percent`` or more connect.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document's set holds
    its distinct 5-word shingles with A-Z lower-cased, or its whole word sequence if
    it has fewer words. A null, empty or blank text has an empty set and is linked
    with nothing. Rows that repeat are documents of their own; rows that share a
    doc_id each keep their own set. Returns one row per row of ``docs``: doc_id,
    n_shingles, component_id (the smallest doc_id in the group), text_hash."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    counts = spark.sparkContext.broadcast(common_counts(docs))
    sets = stored(shingle_sets(docs, counts, percent, whole=False), "near-copies-sets")
    # one row per different set; the number is stored, so it stays the same
    unique = stored(sets.where("n > 0").groupBy("s1", "s2", "n")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
                    .withColumn("node", F.monotonically_increasing_id()), "near-copies-unique")

    columns = unique.select("node", "n", F.posexplode("keys").alias("pos", "key"))
    held = F.count(F.lit(1)).over(Window.partitionBy("key"))
    shared = stored(columns.withColumn("held", held).where("held > 1").drop("held"), "near-copies-columns")

    fronts = stored(shared.groupBy("node", "n").agg(F.collect_list("key").alias("keys")), "near-copies-fronts")

    centre = shared.groupBy("key").agg(F.min(F.struct("pos", "n", "node")).alias("c"))
    centre = centre.select("key", "c.*")
    near = (shared.alias("a").join(centre.alias("b"), "key")
            .where((F.col("a.node") != F.col("b.node")) & _possible(percent)))
    links = _verified(docs, unique, counts, _promising(_pairs(near), fronts, percent), percent)

    groups = linked_components(links, "a", "b")
    known = (shared.join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    main = (known.groupBy("key").agg(F.min(F.struct("pos", "n", "node", "component")).alias("c"),
                                     F.min("component").alias("lo"), F.max("component").alias("hi"))
            .where("lo < hi").select("key", F.col("c.component").alias("main")))
    mixed = stored(known.join(main, "key"), "near-copies-mixed")
    # sizes that a partner of this row can have, given the row's place
    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor((F.col("n") - F.col("pos")) * (100 + percent) / percent) - F.col("n")
    apart = (mixed.where("component != main").where(most >= least)
             .withColumn("bin", F.explode(F.sequence(_size_bin(least), _size_bin(most)))))
    across = (apart.alias("a").join(mixed.withColumn("bin", _size_bin(F.col("n"))).alias("b"),
                                    ["key", "bin"])
              .where((F.col("a.component") != F.col("b.component")) & _possible(percent)))
    more = _verified(docs, unique, counts, _promising(_pairs(across), fronts, percent), percent)

    groups = linked_components(links.unionByName(more), "a", "b")
    named = unique.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("s1", "s2", "n", "component_id")
    return (sets.drop("keys").join(by_set, ["s1", "s2", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one of the smallest
    doc_id. All columns stay. Documents without words, or without a doc_id and near-copies
    that have one, stay too."""
    groups = stored(near_copy_groups(docs, percent).where("n_shingles > 0 and component_id is not null"),
                    "near-copies-groups")
    row = F.struct("doc_id", "text_hash")
    first = groups.where("doc_id is not null").groupBy("component_id").agg(F.min(row).alias("first"))
    others = groups.join(first, "component_id").where(~row.eqNullSafe(F.col("first")))
    again = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    marked = {kind: small_side(stored(df.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                                      .distinct(), f"near-copies-{kind}"))
              for kind, df in (("others", others), ("again", again))}
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    kept = docs.join(marked["others"], same, "left_anti")
    # rows that repeat an id and its text: one of them
    return (kept.join(marked["again"], same, "left_anti")
            .unionByName(kept.join(marked["again"], same, "left_semi").dropDuplicates(["doc_id", "text"])))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.node", "b.node").alias("a"),
                         F.greatest("a.node", "b.node").alias("b")).distinct()


def overlap_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The entries of the matrix product that ``pairs`` (a, b) asks for: a, b, na, nb (the
    sizes of both documents) and shared (how many of their ``keys`` are the same).

    ``sets`` has node, n and keys. The product is cut into blocks of about ``BLOCK``
    entries of the right matrix. A left row meets all its partners in one block; one with very
    many partners is copied to as many blocks as they fill. In a block, every entry of the
    right rows that the left row has too adds one to its pair's count."""
    size = sets.select(F.col("node").alias("b"), "n")
    spread = stored(pairs.join(size, "b").groupBy("a").agg(F.sum("n").alias("entries")), "near-copies-spread")
    blocks = -(-(spread.agg(F.sum("entries")).first()[0] or 1) // BLOCK)
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("entries") / BLOCK))
    placed = (pairs.join(spread, "a")
              .select("a", "b", F.pmod(F.xxhash64("a", part), F.lit(blocks)).alias("block")))
    left = placed.select("block", "a").distinct().join(
        sets.select(F.col("node").alias("a"), F.col("n").alias("na"), "keys"), "a")
    # new names of its own, which tell its columns from those of the right side
    left = left.select(*[F.col(c).alias(c) for c in ("block", "a", "na", "keys")])
    right = placed.join(sets.select(F.col("node").alias("b"), F.col("n").alias("nb"), "keys"), "b").select(
        "block", "a", "b", "nb", "keys")
    return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(
        _block_product, "a long, b long, na long, nb long, shared long")


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a block's rows: the place of their row, and their left document and
    column as one number."""
    keys = rows["keys"].combine_chunks()
    row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
    return row, mix(rows["a"].to_numpy().astype(U64))[row] ^ keys.flatten().to_numpy().view(U64)


def _block_product(left: pa.Table, right: pa.Table) -> pa.Table:
    at, (row, asked) = np.argsort(left["a"].to_numpy()), _entries(right)
    held = np.sort(_entries(left)[1])
    shared = np.zeros(right.num_rows, np.int64)
    if len(held):
        hit = held[np.minimum(np.searchsorted(held, asked), len(held) - 1)] == asked
        shared = np.bincount(row[hit], minlength=right.num_rows)
    of = at[np.searchsorted(left["a"].to_numpy(), right["a"].to_numpy(), sorter=at)] if right.num_rows else at[:0]
    return pa.table({"a": right["a"], "b": right["b"], "na": left["na"].to_numpy()[of], "nb": right["nb"],
                     "shared": shared})


def _promising(pairs: DataFrame, fronts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose expanded columns overlap enough. All that two sets share lies in the
    expanded columns of both or behind those of one, where ``ceil(0.8 n) - 1`` are left."""
    counts = overlap_counts(stored(pairs, "near-copies-met"), fronts)
    most = F.col("shared") + F.ceil(F.greatest("na", "nb") * percent / 100) - 1
    return counts.where(most >= _needed(F.col("na"), F.col("nb"), percent)).select("a", "b")


def _verified(docs: DataFrame, unique: DataFrame, counts, pairs: DataFrame,
              percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = stored(pairs, "near-copies-pairs")
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .join(unique.select("node", "doc_id", F.col("s1").alias("of_node")), "node"),
                   "near-copies-nodes")
    # a doc_id that several texts share brings all of them; the set's hash tells them apart
    sets = shingle_sets(docs.join(small_side(nodes), "doc_id").select("text", "node", "of_node"),
                        counts, percent, whole=True).where("s1 = of_node")
    sets = stored(sets.select("node", "n", "keys"), "near-copies-full")
    linked = F.col("shared") >= _needed(F.col("na"), F.col("nb"), percent)
    return stored(overlap_counts(pairs, sets).where(linked).select("a", "b"), "near-copies-links")
