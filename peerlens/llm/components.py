"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, by alternating large-star and small-star.

    ``links`` has two columns ``a`` and ``b`` of the same integer type; nulls and
    loops are ignored. Returns ``node`` and ``component`` for each node of a
    link; a node without links is not listed. Every step is two shuffles of at
    most one row per link, the number of steps grows with the logarithm of the
    graph's size, and steps are stored tables, never collected.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = stored(_small_star(_large_star(links)), "components")


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the symmetric boolean matrix connects, one fewer than nodes per component."""
    edges, unseen = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root], front = False, [root]
        while front:
            node = front.pop()
            fresh = np.flatnonzero(linked[node] & unseen).tolist()
            unseen[fresh] = False
            edges += [(node, other) for other in fresh]
            front += fresh
    return edges
