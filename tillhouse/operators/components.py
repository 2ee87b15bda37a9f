"""Connected components of a graph represented as an edge list."""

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
)

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node, where `root` is the minimum node in its component.

    `edges` must have two non-null columns of the same orderable type. Each iteration applies the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which roughly halve path lengths. Both use a min aggregation and a join, so a node's
    adjacency list is never collected.
    """
    oriented_edges = materialize(_orient_edges(edges, *edges.columns).distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_large_star(_small_star(oriented_edges)))
    return oriented_edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = _orient_edges(
        lookup_join(edges, min_neighbours, ["node"]), "root", "least"
    )
    return neighbour_edges.unionByName(
        min_neighbours.withColumnRenamed("least", "root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
