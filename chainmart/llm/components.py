"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.files import discard, store


def _state(edges: DataFrame) -> tuple:
    """Count and sum of the links' hashes, which stay the same only if the links do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b, both long).

    ``component`` is the smallest node reachable. Each round moves every node's
    links to its smallest neighbour, first to larger and then to smaller nodes,
    until all links are stars around the smallest nodes; the number of rounds
    grows with the logarithm of the longest chain. Each round's links are stored and those before removed.
    Links with a null end or from a node to itself are ignored.
    """
    larger, smaller = F.greatest("a", "b").cast("long"), F.least("a", "b").cast("long")
    edges = store(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        old, edges = edges, store(moved.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        discard(old)
        before, now = now, _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
