"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_minimum(edges: DataFrame, around: str) -> DataFrame:
    """Links each neighbour of a node to the smallest node around it."""
    lowest = edges.groupBy(around).agg(F.least(F.min("b" if around == "a" else "a"), F.col(around)).alias("low"))
    return edges.join(lowest, around)


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for every node of edges (a, b), both of one orderable type.

    Alternates two steps until nothing changes: every node links its larger neighbours, then itself and its
    smaller ones, to the smallest node it knows (large-star and small-star). Each round is written to the
    checkpoint folder; the driver sees two numbers a round. Nodes without edges do not appear.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = oriented(edges).checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_minimum(both, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_minimum(large, "a")
        edges = oriented(small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")))).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
