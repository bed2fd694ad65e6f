"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (columns a and b, long).

    Alternates large stars and small stars: each node hands its larger, then
    its smaller neighbours to the smallest one it knows, until nothing
    changes. Every step is a grouped minimum and a join, and is written to
    the checkpoint folder, so the graph never leaves the executors.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.where("a != root").select("a", F.col("root").alias("b"))
        )
        large = large.where("a != b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        edges = large.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
        before = now
