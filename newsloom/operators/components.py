"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, a path of n nodes converges in about log n iterations, and a node's neighbours are
aggregated with min() instead of being collected in a single task.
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

from newsloom.operators.joins import join_aggregate
from newsloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (columns a and b) to the minimum node ID in its component.

    The root (minimum) node of each component is omitted from the result.
    """
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)))
    return current.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), ["high"])
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(leaf.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
