"""Connected components of a graph given as an edge table, by alternating star steps.

A large-star step links every larger neighbour of a node to the node's smallest
neighbour; a small-star step does the same for the smaller ones.  Repeated, they
turn each component into a star around its smallest node.  Both steps are a
minimum per node and a join, so a node with very many neighbours is combined on
the map side and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``least``, the smallest of u and all its v."""
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return edges.join(least, F.col("u") == F.col("_u"))


def smallest_in_component(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns u, v); the component is its smallest node.

    Repeated edges and loops do no harm; an empty table gives an empty result.
    Every round is written to shared storage, which also keeps the plan short.
    """
    downward = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = common.stored(downward.where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _with_least(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = common.stored(small.where("u > v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
