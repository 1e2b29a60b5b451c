"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs every node below the smallest node it knows; a few rounds turn every component
into one star.  Minima are combined before the shuffle, so a hub with many links costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long, in any direction, repeats allowed) to one row (node, component) per linked node.

    ``component`` is the smallest node reachable.  Links with a null end and self-links are ignored.
    """
    edges = stored(_downward(links), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "stars")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            break
        before = now
    rooted = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return rooted.union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
