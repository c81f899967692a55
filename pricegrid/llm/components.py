"""Connected components of a graph of links, on tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import computed


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest)


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component, for every node that is linked to a smaller one.

    ``links`` has two columns of one ordered type; direction, repeats and links of a node to
    itself don't matter. Stars of neighbours are moved to ever smaller centres until nothing
    changes, which takes about log(length of the longest chain) rounds. No node's neighbours are
    ever gathered in one place: they are only reduced to their minimum.
    """
    now = computed(links.toDF("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = state
        now = computed(_small_star(_large_star(now)).where("a <> b").distinct())
