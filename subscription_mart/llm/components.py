"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_mart.llm.text import stored


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Each node ``u`` links its neighbours to the smallest of them and itself; ``links`` has (u, v)."""
    lowest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return links.join(lowest, "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that occurs in ``links``; a component is named by its smallest node.

    Each pass joins the links with one minimum per node, so a node with very
    many links is never gathered in one place, and the number of links never
    grows.  The number of passes follows the logarithm of the longest path.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_toward_minimum(both_ways).where("v > u and v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        small = _toward_minimum(large)
        edges = stored(small.select("u", F.col("low").alias("v"))
                       .union(small.where("v != low").select("v", "low")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
