"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, long chains converge in few iterations, and a node's neighbours are aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from foliotrail.relational.joins import skew_safe_join
from foliotrail.sources.scratch import materialise


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.where((col("points") == 1) & (col("degree") > 1)).isEmpty()


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the minimum node in its component."""
    oriented_edges = input_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialise(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
