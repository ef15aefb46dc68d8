"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.groups import with_group_minimum
from spendcast.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `id` with its `component_id`, the smallest id reachable through the (`src`, `dst`) edges.

    The smallest id of each component is omitted. Edges are undirected, and duplicates, self-loops and edges with a null
    endpoint are ignored. Runs until the graph is a star forest, with no iteration limit. Adjacency lists are never
    materialized.
    """
    current_df = checkpoint(_canonicalize_edges(edges_df.select("src", "dst")))
    while not _is_star_forest(current_df):
        current_df = checkpoint(_small_star(_large_star(current_df)))
    return current_df.select(
        F.col("src").alias("id"), F.col("dst").alias("component_id")
    )


def with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id` to a DataFrame with an `id` column. An id with no edges is its own component."""
    labelled_df = df.join(connected_components(edges_df), "id", "left")
    return labelled_df.withColumn("component_id", F.coalesce("component_id", "id"))


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges_df.select(
        F.inline(both_directions), *edges_df.drop("src", "dst").columns
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_minimum(
        symmetrize_edges(edges_df), "src", "dst", "smallest"
    )
    larger_neighbours_df = with_min_df.filter(F.col("dst") > F.col("src"))
    return _canonicalize_edges(
        larger_neighbours_df.select(F.least("src", "smallest").alias("src"), "dst")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_df = with_group_minimum(edges_df, "src", "dst", "smallest")
    new_src = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return _canonicalize_edges(
        with_min_df.select(new_src.alias("src"), F.col("smallest").alias("dst"))
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    valid_df = edges_df.filter(F.col("src") != F.col("dst"))
    return valid_df.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        symmetrize_edges(edges_df)
        .groupBy("src")
        .agg(F.min("dst").alias("smallest"), F.count("*").alias("degree"))
    )
    return (
        nodes_df.filter(
            (F.col("smallest") < F.col("src")) & (F.col("degree") > 1)
        ).count()
        == 0
    )
