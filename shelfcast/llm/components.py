"""Connected components for distributed edge lists and for small graphs within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import join_skewed_aggregates
from shelfcast.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for each non-root vertex, where the root is the component's minimum id.

    ``edge_list`` has two id columns, and ``component_id`` is the root's id. Large-star and small-star
    steps alternate (Kiveris et al., 2014), so long chains converge in a logarithmic number of iterations.
    Neighbours are aggregated to their minimum and never collected, so vertices can have any degree.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("id", "component_id")


def find_local_roots(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each vertex's component, given the edges ``(left[i], right[i])``."""
    parent = np.arange(n_vertices)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return parent


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return join_skewed_aggregates(edges, parents, "low", "left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_skewed_aggregates(edges, min_neighbours, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter("has_lower = 1 AND degree > 1").isEmpty()
