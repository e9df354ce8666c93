"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to its component's smallest node: node, component.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger ones, then to its smaller ones. Every step groups
    and joins links, never a component's members, and is stored, so the number
    of rounds grows with the logarithm of the longest path. Null nodes and loops
    are left out; nodes without links aren't in the result.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = signature(edges)
    while state[0]:
        edges = stored(pull_lower(pull_higher(edges)), "links")
        previous, state = state, signature(edges)
        if state == previous:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots).distinct()


def signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())


def pull_higher(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where(F.col("near") > F.col("node")).join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def pull_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where(F.col("high") != F.col("low")).union(
        least.select("high", F.col("least").alias("low"))).distinct()
