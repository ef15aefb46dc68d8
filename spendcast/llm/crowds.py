"""Exact match counts for dense clusters of near-duplicate vectors, without an all-pairs comparison.

Each cluster is bucketed into rings by angle to its centroid. By the triangle inequality, all pairs match between two
rings near the centroid, and none match between rings that are far apart. Only the remaining ring pairs are compared,
tile by tile.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.cosines import angles_to_centre, centres_of, count_links
from spendcast.llm.groups import (
    TILE_PAIR_KEYS,
    repartition_by_cell,
    replicate_to_tile_pairs,
    assign_tile,
)
from spendcast.operators.skew import broadcast_if_small
from spendcast.session import checkpoint

# Number of rings within the maximum match angle. At a cosine threshold of 0.95, a group has at most 80 rings.
_RINGS_PER_REACH = 8
# Well above the floating-point rounding error of an angle.
_ANGLE_TOLERANCE = 1e-6
_TILES_PER_PART = 2**32
_PART_KEYS = ["group", "ring", "open"]


def count_group_links(
    membership_df: DataFrame,
    vectors_df: DataFrame,
    width: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Count each vector's matches within its `group`, weighted by `copies`.

    Returns partial counts (`id`, `n_links`) for the caller to sum. `membership_df` has `group`, `id`, `copies` and
    `open`, and a pair counts only if at least one of its rows is open. `vectors_df` holds the `vector` for each id.
    The matching pairs are never materialized.
    """
    members_df = _add_centroid_angles(
        membership_df, vectors_df, width, threshold, tile_rows
    )
    inferred_counts_df, cells_df = prune_by_rings(members_df, threshold, tile_rows)
    computed_counts_df = repartition_by_cell(cells_df, *TILE_PAIR_KEYS).mapInArrow(
        partial(count_links, width, threshold), "id long, n_links long"
    )
    return inferred_counts_df.union(computed_counts_df)


def prune_by_rings(
    members_df: DataFrame, threshold: float, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the match counts inferred from `angle` alone, and the `TILE_PAIR_KEYS` cells that still need comparing."""
    max_angle = math.acos(threshold)
    ring_width = (
        max(max_angle - 2 * _ANGLE_TOLERANCE, _ANGLE_TOLERANCE) / _RINGS_PER_REACH
    )
    bucketed_df = checkpoint(
        members_df.withColumn("ring", F.floor(F.col("angle") / ring_width))
    )
    planned_df = bucketed_df.join(
        broadcast_if_small(
            _plan_ring_comparisons(bucketed_df, max_angle, ring_width, tile_rows)
        ),
        _PART_KEYS,
    )
    inferred_counts_df = planned_df.selectExpr(
        "id", "linked_copies - IF(links_itself, copies, 0) AS n_links"
    )

    tiled_df = planned_df.withColumn(
        "tile", _first_tile_id(F.struct("ring", "open")) + assign_tile(F.col("tiles"))
    )
    first_tile = _first_tile_id(F.col("other"))
    partner_tiles = F.sequence(first_tile, first_tile + F.col("other.tiles") - 1)
    cells_df = replicate_to_tile_pairs(
        tiled_df.withColumn("other", F.explode("doubtful")), partner_tiles
    )
    return inferred_counts_df, cells_df.select(
        *TILE_PAIR_KEYS, "tile", "id", "copies", "vector"
    )


def _add_centroid_angles(
    membership_df: DataFrame,
    vectors_df: DataFrame,
    width: int,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Return the members of groups that have an open row, each with its `angle` to the group's centroid.

    The choice of centroid does not affect the counts, so it is estimated from a single tile.
    """
    open_groups = membership_df.filter("open").groupBy("group")
    group_stats_df = open_groups.agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles"), F.min("id").alias("anchor")
    )
    members_df = checkpoint(
        vectors_df.join(
            broadcast_if_small(
                membership_df.join(broadcast_if_small(group_stats_df), "group")
            ),
            "id",
        )
    )

    sample_df = members_df.filter(
        F.col("open")
        & ((assign_tile(F.col("tiles")) == 0) | (F.col("id") == F.col("anchor")))
    )
    partitioned_df = repartition_by_cell(
        sample_df.select("group", "id", "vector"), "group"
    )
    centroids_df = partitioned_df.mapInArrow(
        partial(centres_of, width, threshold), "group long, centre array<double>"
    )
    with_centroid_df = members_df.drop("tiles", "anchor").join(
        broadcast_if_small(centroids_df), "group"
    )
    schema = (
        with_centroid_df.drop("centre")
        .withColumn("angle", F.lit(None).cast("double"))
        .schema
    )
    return with_centroid_df.mapInArrow(partial(angles_to_centre, width), schema)


def _plan_ring_comparisons(
    bucketed_df: DataFrame, max_angle: float, ring_width: float, tile_rows: int
) -> DataFrame:
    """Count guaranteed matches for each ring's open and closed parts, and list the parts to compare as `doubtful`."""
    parts_df = bucketed_df.groupBy(*_PART_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles"), F.sum("copies").alias("copies")
    )
    other_parts_df = parts_df.select(
        "group", F.struct("ring", "open", "tiles", "copies").alias("other")
    )
    pairs_df = parts_df.join(other_parts_df, "group").filter(
        F.col("open") | F.col("other.open")
    )

    ring = F.col("ring")
    other_ring = F.col("other.ring")
    always_matches = (ring + other_ring + 2) * ring_width < max_angle - _ANGLE_TOLERANCE
    never_matches = (
        F.abs(ring - other_ring) - 1
    ) * ring_width > max_angle + _ANGLE_TOLERANCE
    is_same_part = (ring == other_ring) & (F.col("open") == F.col("other.open"))
    return pairs_df.groupBy(*_PART_KEYS, "tiles").agg(
        F.sum(F.when(always_matches, F.col("other.copies")).otherwise(0)).alias(
            "linked_copies"
        ),
        F.bool_or(always_matches & is_same_part).alias("links_itself"),
        F.collect_list(F.when(~always_matches & ~never_matches, F.col("other"))).alias(
            "doubtful"
        ),
    )


def _first_tile_id(part: Column) -> Column:
    return (2 * part["ring"] + part["open"].cast("int")) * _TILES_PER_PART
