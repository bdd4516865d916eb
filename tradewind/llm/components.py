"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.sources.tables import materialize


def _edge_state(edges: DataFrame) -> tuple:
    """A digest of the edge set that changes whenever an edge changes."""
    return tuple(edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``u``, ``v`` long): the smallest node reachable.

    Alternates large-star and small-star steps: each links a node's neighbours
    to the smallest node it knows, until every component is a star.  Both work
    by map-side-combined minima and joins, so no node's neighbours are
    gathered; the number of steps grows with the logarithm of the graph's
    size.  Each step is written to shared storage.
    """
    ordered = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = materialize(ordered.distinct(), "edges")
    state = _edge_state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = (both.join(low, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u != v").distinct())
        # every edge now points from a node to a smaller one
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.*")
        edges = materialize(small.filter("u != v").distinct(), "edges")
        before, state = state, _edge_state(edges)
        if state == before:
            break
    stars = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
