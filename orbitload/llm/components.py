"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.llm.batches import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Each node and its larger neighbours point at the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _up(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them (links run from larger to smaller)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest)


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link, from rows ``a, b`` in any direction; the root is the smallest node.

    Links are turned toward the smallest neighbour, in two alternating ways,
    until every component is a star. Each round is one stored table; the number
    of rounds grows with the logarithm of the longest chain. Self-links and
    repeated links do no harm.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, state = stored(links.distinct(), "links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        if now[0]:
            links = stored(_up(_toward_smallest(links).distinct()).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
