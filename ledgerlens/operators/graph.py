"""Connected components by alternating star contraction.

Every round points each node's larger neighbours at the smallest node near
it, first across all neighbours and then across the smaller ones only.
Distances to a component's smallest node shrink by a constant factor per
round, so the number of rounds follows the logarithm of the longest chain.
Rounds run until nothing changes; there is no limit on their number. The
number of tasks follows the number of links left, so that the many small
steps of a sparse graph do not each leave a file per session partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node named in `links` with the smallest node of its component.

    `left` and `right` hold nodes of one kind; the order of a link's ends,
    repeated links and links of a node to itself do not matter, and links
    with a null end are ignored. Returns (node, component). Links are
    checkpointed to the session's checkpoint folder every round, so the plan
    does not grow and a lost executor does not replay earlier rounds.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    alone = ends.where("u = v").select("u", "v")
    edges = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        tasks = state[0] // LINKS_PER_TASK + 1
        pointed = _large_star(edges.coalesce(tasks), tasks).checkpoint()  # read several times by the next step
        edges = _small_star(pointed, tasks).checkpoint()
    roots = edges.select(F.col("v").alias("u"), "v")
    return (
        edges.union(roots).union(alone).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    )


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    pointed = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return pointed.coalesce(tasks).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct().coalesce(tasks)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every `left` node with the smallest `left` node of its component.

    All left nodes that share a right node are linked to the smallest of
    them, which keeps the same components with one link per edge.
    Returns (left, label).
    """
    pairs = edges.select(left, right).distinct()
    smallest = pairs.groupBy(right).agg(F.min(left).alias("first_left"))
    components = connected_components(pairs.join(smallest, right), left, "first_left")
    return components.select(F.col("node").alias(left), F.col("component").alias("label"))
