"""Connected components of a large graph with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Larger and smaller neighbours are hung in turn on the smallest one that a node knows. A node
    with very many neighbours is only a join key, never one group, and the rounds grow with the
    logarithm of the longest path. Loops and NULLs are left out. All joins are sort-merge joins, since
    a table of nodes that is broadcast has to fit in the driver's memory.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest.hint("merge"), "a").where("b > a AND b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.where("a <> m")).distinct()
        larger = written(larger, "edges")
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest.hint("merge"), "a").where("b <> m").select("b", "m").union(lowest.select("a", "m")).distinct()
        edges = written(smaller.toDF("a", "b"), "edges")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
