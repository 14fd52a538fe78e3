"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node it is connected with: (node, component).

    Works in rounds. In the first half of a round each node hands the smallest node it
    knows to its larger neighbours, in the second to its smaller ones; the links
    shrink to stars around the smallest nodes, in a number of rounds that grows with
    the logarithm of the longest chain. Links are kept in the session's checkpoint
    folder between rounds. Self-links and repeated links are allowed; null ends are not.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    known = None
    while True:
        stars = _small_star(_large_star(links)).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        links, known = stars, state
    ends = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(stars.select(F.col("b"), F.col("b"))).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node that this node knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to its smallest neighbour."""
    down = links.where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
