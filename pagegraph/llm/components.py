"""Connected components of undirected graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b: bigint) with their component.

    Returns ``node`` and ``component``, the smallest node of the component;
    one row for each node that has a link to another node.

    Each round sends every node to the member of its neighbourhood with the
    smallest hash and keeps the links between the nodes that remain.  A fixed
    share of the nodes disappears each round, a star of any size at once, so
    the work over all rounds is in proportion to the links.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        seed = F.lit(len(moves))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", seed), "b")).alias("n"))
        own = F.struct(F.xxhash64("a", seed), F.col("a").alias("b"))
        moved = stored(
            nearest.select(F.col("a").alias("node"), F.least("n", own)["b"].alias("target")),
            "moves",
        )
        moves.append(moved)
        left = moved.select(F.col("node").alias("a"), F.col("target").alias("x"))
        right = moved.select(F.col("node").alias("b"), F.col("target").alias("y"))
        links = stored(
            links.join(left, "a")
            .join(right, "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    placed = moves.pop()
    while moves:
        later = placed.select(F.col("node").alias("target"), F.col("target").alias("last"))
        placed = moves.pop().join(later, "target", "left").select(
            "node", F.coalesce("last", "target").alias("target")
        )
    placed = stored(placed, "placed")
    smallest = placed.groupBy("target").agg(F.min("node").alias("component"))
    return placed.join(smallest, "target").select("node", "component")
