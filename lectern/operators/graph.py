"""Iterative graph algorithms as DataFrame jobs: connected components and
weighted PageRank. Each round is a join and an aggregation; lineage is cut
with ``checkpoint()`` into the session's checkpoint folder so long runs stay
cheap to plan and survive lost executors."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.config import checkpoint_root, stored
from lectern.operators.pairs import SENT


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph given as pairs of node ids.

    Alternating stars: every node hands its larger neighbours to the smallest node
    it knows, then its smaller ones, until each component is one star around its
    smallest node. The pairs never grow in number, and long chains shrink by
    halves, so few rounds are needed whatever the shape. Pairs with a null or with
    two equal ids add nothing. Returns node, component (the smallest node id) for
    every node that has an edge to another.
    """
    checkpoint_root(edges.sparkSession)
    # always (larger, smaller)
    e = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
         .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
         .distinct().checkpoint(eager=True))
    seen = None
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hub = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(hub, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        hub = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(hub, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(hub.select("u", F.col("m").alias("v"))).distinct())
        e = small.checkpoint(eager=True)
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            break
        seen = now
    stars = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Components of a bipartite graph of nodes and tokens (an edge links a node
    to a token it holds; two nodes sharing a token are linked).

    Each token links its nodes to its smallest one, so a token held by many nodes
    gives one pair per node. Returns node, component (the smallest node id in its
    component).
    """
    e = edges.select(F.col(node).alias("n"), F.col(token).alias("t"))
    hub = e.groupBy("t").agg(F.min("n").alias("m"))
    found = linked_components(e.join(hub, "t").select(F.col("n").alias("a"), F.col("m").alias("b")))
    return (e.select(F.col("n").alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, check_every: int = 10) -> DataFrame:
    """Weighted PageRank over directed edges; returns node, score (sum 1).

    Each node passes its score to its out-neighbours in proportion to edge
    weight; teleport is uniform. Iterates until the summed absolute change of
    one round is below ``tol`` (checked every ``check_every`` rounds).
    Nodes without out-edges spread their score uniformly.

    The edges are stored once, by the node that they lead to. A round sends each
    node's score to them and sums it there, so that one number per node is shuffled
    and not one per edge.
    """
    checkpoint_root(edges.sparkSession)
    e = stored(edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).cast("double").alias("w"))
               .where("s is not null").repartition("d"), "pagerank-edges")
    nodes = stored(e.select(F.col("s").alias("v"), "w").unionByName(e.select(F.col("d").alias("v"), F.lit(0.0).alias("w")))
                   .groupBy("v").agg(F.sum("w").alias("out")), "pagerank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("v").alias("node"), F.lit(0.0).alias("score"))
    any_sinks = not nodes.where("out = 0").isEmpty()
    ranks = nodes.withColumn("r", F.lit(1.0 / n))
    start = nodes.withColumn("c", F.lit(0.0))
    base = (1.0 - damping) / n
    for i in itertools.count(1):
        spread = F.lit(0.0)
        if any_sinks:
            # score of nodes without out-edges is spread over all nodes; a
            # driver-side scalar per round keeps each round's plan flat
            mass = ranks.where("out = 0").agg(F.sum("r")).collect()[0][0] or 0.0
            spread = F.lit(mass / n)
        passed = ranks.where("out > 0").select(F.col("v").alias("s"), (F.col("r") / F.col("out")).alias("r"))
        if n <= SENT:
            passed = F.broadcast(passed)
        got = e.join(passed, "s").select(F.col("d").alias("v"), F.lit(None).cast("double").alias("out"),
                                         (F.col("r") * F.col("w")).alias("c"))
        new = (got.unionByName(start).groupBy("v").agg(F.max("out").alias("out"), F.sum("c").alias("c"))
               .select("v", "out", (F.lit(base) + F.lit(damping) * (F.col("c") + spread)).alias("r")))
        if any_sinks or i % check_every in (0, check_every - 1):
            # the round before the comparison too, so that it isn't computed twice
            new = new.checkpoint(eager=True)
        if i % check_every == 0:
            delta = (new.join(ranks.select("v", F.col("r").alias("r0")), "v")
                     .agg(F.sum(F.abs(F.col("r") - F.col("r0")))).collect()[0][0])
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    return ranks.select(F.col("v").alias("node"), F.col("r").alias("score"))
