"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in ``links`` (long ``a`` and ``b``).

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest
    one, then its smaller neighbours. Every component ends as a star around its smallest node, after
    a number of rounds that grows with the logarithm of its size."""

    def state(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = written(edges.distinct(), "components")
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, seen = state(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node without smaller neighbours keeps its links through its larger neighbours.
        larger = written(larger.distinct(), "components")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = state(smaller.union(least.select("a", F.col("m").alias("b"))))
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
