"""Connected components of an edge list, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from rankcast.llm.corpus import skew_aware_join, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list; a root is its component's minimum.

    The iteration count grows with the logarithm of component size. Each iteration is materialized, so a
    failure loses at most one.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while True:
        edges = materialize(edges.distinct(), "links")
        if _has_converged(edges):
            return edges
        edges = _small_star_step(_large_star_step(edges))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return skew_aware_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        skew_aware_join(edges, min_neighbours, "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    is_unresolved = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
    )
