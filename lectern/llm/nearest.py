"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is rotated at random and keeps one bit per dimension: the sign. With
the vector's length and its code's fit (the inner product of the code with the unit
vector) the bits give an estimate of any inner product and a bound on its error.
Queries meet the vectors in blocks. In a block, the k-th best lower bound is a bar
that a neighbour's upper bound must reach; only those are compared by their
original vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import stored

# Vectors are copied once per block of queries, and queries once per block of vectors.
# Blocks grow with the table, so that the copies don't, until they reach BLOCK_BYTES.
BLOCK, QUERY_BLOCK = 4096, 1024     # fewest rows in a block, if the table has more
BLOCK_BYTES = 1 << 25               # most bytes of vectors in a block
COPIES = 16                         # copies of a row while blocks can still grow
PAIRS = 1 << 22                     # estimates held at once
# the estimate's error lies below WIDTH standard errors but for about 3 in 1000 pairs
WIDTH = 3.0

CODED = "vec_id long, vector array<double>, bits binary, norm double, fit double"


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def coded(vectors: DataFrame) -> DataFrame:
    """vec_id, vector, and its code: packed sign bits, norm and fit. ``vectors`` has
    vec_id and vector (finite numbers, of one size, not all zero)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            # scaled first, so that squares neither overflow nor vanish
            top = np.abs(x).max(axis=1)
            norm = np.linalg.norm(x / top[:, None], axis=1)
            turned = (x / top[:, None] / norm[:, None]) @ rotation(x.shape[1])
            fit = np.abs(turned).sum(axis=1) / math.sqrt(x.shape[1])
            bits = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b.tobytes() for b in bits], pa.binary()),
                 pa.array(norm * top), pa.array(fit)],
                ["vec_id", "vector", "bits", "norm", "fit"])

    return vectors.mapInArrow(encode, CODED)


def block_count(rows: int, least: int, width: int) -> int:
    """Blocks for ``rows`` vectors of ``width`` numbers."""
    most = max(1, BLOCK_BYTES // (8 * max(1, width)))
    return max(1, math.ceil(rows / min(most, max(least, math.ceil(rows / COPIES)))))


def _matrix(t: pa.Table) -> np.ndarray:
    return t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first,
    ties to the smaller id; all candidates if there are fewer.

    Reads ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. ``is_query`` picks the queries by those two columns; every row with
    another vec_id is a candidate. Rows that repeat are candidates of their own. Rows
    without an id, and vectors that are null, empty, all zero, or hold a null or
    non-finite number take no part; nor do vectors whose size is not the most common
    one. Returns query_id, rank (from 1), vec_id, score (the inner product of the
    original vectors in double precision)."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists("vector", lambda x: x != 0))
    clean = vectors.select(F.col("vec_id").cast("long"), v.alias("vector"), is_query.alias("is_query"))
    clean = clean.where(F.col("vec_id").isNotNull() & usable)
    clean = stored(clean, "nearest-vectors")
    size, rows, queries = clean.select(F.mode(F.size("vector"), True), F.count(F.lit(1)),
                                       F.count_if("is_query")).first()
    clean = clean.where(F.size("vector") == F.lit(size or 0))
    blocks, query_blocks = (block_count(n, least, size or 0)
                            for n, least in ((rows, BLOCK), (queries, QUERY_BLOCK)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")

    left = (coded(clean.select("vec_id", "vector")).withColumn("block", one_of(blocks))
            .withColumn("query_block", every(query_blocks)))
    right = (clean.where("is_query").select("vec_id", "vector").dropDuplicates()
             .withColumn("query_block", one_of(query_blocks)).withColumn("block", every(blocks)))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = ([], [], [])
        if data.num_rows and asked.num_rows:
            x, q = _matrix(data), _matrix(asked)
            ids, query_ids = data["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            norm, fit = data["norm"].to_numpy(), data["fit"].to_numpy()
            width = x.shape[1]
            bits = np.frombuffer(b"".join(data["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1
            turned = ((q / np.linalg.norm(q, axis=1)[:, None]) @ rotation(width)).astype(np.float32)
            scale = (norm / fit / math.sqrt(width)).astype(np.float32)
            # how far estimates of <x, q> / |q| may be off
            error = norm * WIDTH * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(1, width - 1)) / fit + 1e-5 * norm
            together = max(1, PAIRS // len(ids))
            for i in range(len(q)):
                if i % together == 0:
                    estimates = turned[i:i + together] @ signs.T * scale
                est = estimates[i % together]
                other = ids != query_ids[i]
                low = np.where(other, est - error, -np.inf)
                bar = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                near = np.flatnonzero(other & (est + error >= bar))
                score = x[near] @ q[i]
                best = np.lexsort((ids[near], -score))[:k]
                found[0].append(np.full(len(best), query_ids[i]))
                found[1].append(ids[near][best])
                found[2].append(score[best])
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({name: np.concatenate([np.zeros(0, kind), *part]) for name, part, kind in
                         zip(("query_id", "vec_id", "score"), found, kinds)})

    keys = ["block", "query_block"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
