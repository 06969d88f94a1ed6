"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (both.join(lowest, "node").where("other > node")
            .select(F.col("other").alias("a"), F.least("node", "lowest").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    moved = edges.join(lowest, "a").where("b > lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that columns ``a`` and ``b`` of ``edges`` link.

    ``component`` is the smallest node reachable.  Edges with a null end and
    loops are ignored; no edges give no rows.  Each pass is written to the
    shared folder; passes grow with the logarithm of the longest chain.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "component-edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        current = stored(_small_star(_large_star(current)), "component-edges")
