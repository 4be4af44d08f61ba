"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest neighbour of u, found with a map-side combined aggregation."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``edges(u, v)`` that isn't its component's smallest node.

    Rounds of star contraction: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones are. The number of edges
    never grows, and the rounds needed grow with the logarithm of the longest
    chain. Each round is stored, so its lineage ends there. Empty input gives
    an empty result; loops and repeated edges are ignored.
    """
    current = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = tuple(state)
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = _with_least(large).select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e")).select("e.*")
        current = stored(small.where("u <> v").distinct(), "edges")
