"""Connected groups of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.sources.merge import Staging


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_groups(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``group`` for the nodes in the links ``a``, ``b``.

    A group is named by its smallest node, which has no row of its own.
    Each round halves the distances to the smallest node or better, and none
    brings the links of a group together in one task's memory.
    """
    links, seen, rounds = links.where("a <> b"), None, 0
    while True:
        links = staging.materialize(_small_star(_large_star(links).distinct()).distinct(), f"links-{rounds}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if rounds:
            staging.drop(f"links-{rounds - 1}")
        if state == seen:
            return links.toDF("node", "group")
        seen, rounds = state, rounds + 1
