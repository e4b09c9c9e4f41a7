"""Connected components of a large graph, by alternating star contractions.

A large-star step links every larger neighbour of a node to the smallest node
around it, a small-star step does so for the smaller ones. Both keep the
components as they are, and after a few alternations each component is a star
around its smallest node. Every step is a join and an aggregation, so no
component is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricseal.llm.corpus import stored


def _smallest_around(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest node among u and its neighbours v."""
    return stored(
        edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "component-minima"
    )


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v); root is the component's smallest node.

    Self-links, repeated and null links are ignored; nodes without a link to another
    node are not returned.
    """
    edges = stored(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "component-edges",
    )
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        minima = _smallest_around(both)
        large = stored(
            both.where("v > u").join(minima, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "component-edges",
        )
        minima = _smallest_around(large)
        moved = large.join(minima, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = stored(moved.unionByName(minima.select("u", F.col("m").alias("v"))).distinct(), "component-edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
