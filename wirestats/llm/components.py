"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (a, b): the smallest node it reaches.

    Each round hangs all neighbours of a node below the smallest of them, first
    the larger ones and then the others, until nothing moves.  A node with very
    many links costs one pre-aggregated minimum and one join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        hung = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                .where("u != v").distinct())
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        edges = stored(hung.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(lowest.select("u", F.col("low").alias("v"))).where("u != v").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
