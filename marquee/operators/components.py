"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` per linked node; component is the smallest node reached.

    ``links`` holds undirected links between values of one orderable type; loops, repeated
    links and nulls are ignored. Alternating star contraction: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise, until each
    component is a star around its smallest node. That takes about log(n) rounds, each a
    partial aggregate and a join, so a node with very many links is never one task's work.
    """
    a, b = F.col(a), F.col(b)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = stored(edges, "links")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u"))
        edges = stored(_to_smallest(large, F.lit(True), keep_node=True), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    centres = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _to_smallest(edges: DataFrame, which, keep_node: bool = False) -> DataFrame:
    """Links from the neighbours ``v`` of each ``u`` to the smallest of ``u`` and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.where(which).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_node:
        moved = moved.unionByName(smallest.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number and order-free hash sum of the links: equal when nothing has changed."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
