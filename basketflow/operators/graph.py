"""Co-purchase graph analytics: connected components and weighted PageRank.

Both are iterative DataFrame jobs: each round is a join of the edge list
with the current node values and a grouped min (components) or sum (rank),
with map-side combining so a hub item with many partners reduces per task.
Lineage is cut with ``checkpoint()`` into the session's shared checkpoint
folder every few rounds, so long iterations neither grow the plan nor
recompute from the start after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    a = edges.select(F.col("item_1").alias("src"), F.col("item_2").alias("dst"), "pair_count")
    b = edges.select(F.col("item_2").alias("src"), F.col("item_1").alias("dst"), "pair_count")
    return a.unionByName(b)


def component_labels(edges: DataFrame) -> DataFrame:
    """node and label, the smallest node of its connected component, for every node of the edges (src, dst).

    Alternates two steps on edges that point from a node to a smaller one:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest it knows. Paths shrink to stars in a number of rounds that grows
    with the logarithm of their length. Each step is a grouped minimum and a
    join, both of which split a node with very many neighbours.
    """
    ordered = edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = ordered.unionByName(ordered.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(smallest, "u")
        small = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smallest.withColumnRenamed("m", "v"))
        ordered = small.distinct().checkpoint()
        state = ordered.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = ordered.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return ordered.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)


def connected_components(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Label every item with an edge by the smallest item id of its component, and give the component's size.

    Edges are pairs with pair_count >= min_count.
    """
    edges = pairs.where(F.col("pair_count") >= min_count).select(F.col("item_1").alias("src"), F.col("item_2").alias("dst"))
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("item_id"), F.col("label").alias("component_id"), "component_size")


def item_rank(
    pairs: DataFrame, damping: float = 0.85, tol: float = 1e-8, block: int = 16
) -> DataFrame:
    """Weighted PageRank of items on the undirected co-purchase graph.

    score(i) = (1 - d) / N + d * sum_j score(j) * w(i, j) / W(j). The graph is
    undirected, so every node both sends and receives: there is no dangling
    mass and the scores keep summing to 1. Rounds run lazily in blocks; after
    each block the scores are checkpointed and the iteration stops once a
    whole block changes no score by more than ``tol`` times the mean score.
    """
    und = _undirected(pairs)
    weight = und.groupBy("src").agg(F.sum("pair_count").alias("w_total"))
    # Transition weight from src to dst: w(src, dst) / W(src), laid out by src for the join.
    trans = (
        und.join(weight, "src")
        .select("src", "dst", (F.col("pair_count") / F.col("w_total")).alias("p"))
        .repartition("src")
        .checkpoint()
    )
    nodes = weight.select(F.col("src").alias("item_id"))
    n = nodes.count()
    if n == 0:
        return nodes.select("item_id", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / n
    scores = nodes.select("item_id", F.lit(1.0 / n).alias("score")).checkpoint()
    while True:
        new = scores
        for _ in range(block):
            new = (
                trans.join(new.withColumnRenamed("item_id", "src"), "src")
                .groupBy("dst")
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
                .withColumnRenamed("dst", "item_id")
            )
        new = new.checkpoint()
        delta = (
            new.join(scores.withColumnRenamed("score", "old"), "item_id")
            .agg(F.max(F.abs(F.col("score") - F.col("old"))))
            .first()[0]
        )
        scores = new
        if delta is None or delta < tol / n:
            break
    return scores
