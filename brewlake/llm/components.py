"""Connected components of a distributed edge list.

Alternates two steps until the edges stop changing: every node links its
larger neighbours to its smallest neighbour, then every node links its smaller
neighbours to the smallest of them. Both steps keep components together and
shrink them to stars around their smallest node, in a number of rounds that
grows with the logarithm of the size. Each step is a minimum per node, which
Spark pre-aggregates, and a join with one row per node on one side, so a node
with very many neighbours is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import stage


def _oriented(a, b) -> DataFrame:
    """Edges from the larger node ``u`` to the smaller node ``v``."""
    return F.greatest(a, b).alias("u"), F.least(a, b).alias("v")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node with an edge to another node, ``root``
    being the smallest node of its component. Edges with a null end are
    ignored."""
    edges = stage(edges.select(*_oriented(F.col(a), F.col(b))).where("u != v").distinct(), "edges")

    def mark(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, after = None, mark(edges)
    while before != after:
        edges = stage(_small_star(_large_star(edges)), "edges")
        before, after = after, mark(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
