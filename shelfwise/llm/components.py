"""Connected components of a large graph by alternating stars.

Every node's neighbours are tied to the smallest of them, first those above the node, then
those below it. Components turn into stars around their smallest node in a few rounds, also
where one node has a large part of all links.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.scratch import new_folder, written


def _star(links: DataFrame, above: bool) -> DataFrame:
    """``links`` are pairs a > b. Ties neighbours above a node, or below it, to its smallest neighbour."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if above else links
    least = side.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = side.join(least, "a")
    moved = tied.where(F.col("b") > F.col("a")) if above else tied
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not above:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def component_of(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node that isn't the smallest.

    ``links`` has columns ``a`` and ``b`` of whole numbers; repeated links, links in both directions
    and links of a node with itself are fine.
    """
    folder = new_folder(links.sparkSession, "components")
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = written(pairs.where(F.col("a") > F.col("b")).distinct(), os.path.join(folder, "links"))
    state, step = None, 0
    while True:
        # Two equal sums in a row mean that no link has moved.
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, step = now, step + 1
        pairs = written(_star(_star(pairs, above=True), above=False), os.path.join(folder, f"round-{step:03d}"))
