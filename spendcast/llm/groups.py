"""Operations on skewed groups, where a single group may hold a large share of all rows."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.batches import iter_group_batches
from spendcast.operators.skew import broadcast_if_small
from spendcast.session import checkpoint, get_shuffle_partitions

TILE_PAIR_KEYS = ("group", "low_tile", "high_tile")

# Takes a row index and an array of candidate indices, and returns a mask of the candidates similar to that row.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_ROW_OVERHEAD_BYTES = 512


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of `value_col` for each non-null `key_col` as `output_col`. `df` is scanned twice.

    Keys are salted by value to mitigate skew, so the final per-key step sees only one row per salt.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.hash(value_col), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    partial_min_df = salted_df.groupBy(key_col, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key_col))
    )
    return salted_df.join(group_min_df, [key_col, "_salt"]).drop("_salt")


def assign_tile(num_tiles: Column) -> Column:
    """Return a row's tile index within its group, based on a hash of `group` and `id`."""
    return F.pmod(F.xxhash64("group", "id"), num_tiles)


def replicate_to_tile_pairs(df: DataFrame, partner_tiles: Column) -> DataFrame:
    """Replicate each row to the `TILE_PAIR_KEYS` cells that pair its `tile` with each of `partner_tiles`."""
    cell_cols = {
        "low_tile": F.least("tile", "_partner"),
        "high_tile": F.greatest("tile", "_partner"),
    }
    return (
        df.withColumn("_partner", F.explode(partner_tiles))
        .withColumns(cell_cols)
        .drop("_partner")
    )


def pair_tiles(df: DataFrame) -> DataFrame:
    """Replicate rows to `TILE_PAIR_KEYS` cells so that each `open` row shares a cell with every row in its group.

    A group's open rows are hashed into `open_tiles` tiles, and its other rows into `closed_tiles` additional tiles.
    Closed tiles are never paired with each other. The `tile` column holds the row's own tile.
    """
    num_open = F.col("open_tiles")
    num_closed = F.col("closed_tiles")
    tiled_df = df.withColumn(
        "tile",
        F.when(F.col("open"), assign_tile(num_open)).otherwise(
            num_open + assign_tile(num_closed)
        ),
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(F.col("open"), num_open + num_closed).otherwise(num_open) - 1
    )
    return replicate_to_tile_pairs(tiled_df, partner_tiles).drop(
        "open_tiles", "closed_tiles"
    )


def repartition_by_cell(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort rows for `iter_group_batches`.

    Cells are expensive relative to their byte size, so the partition count is fixed to prevent AQE coalescing.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, "id")


def spanning_forest(
    connected: np.ndarray, unvisited: np.ndarray, is_similar: SimilarityPredicate
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield a spanning forest of the similarity graph as (root, parent, children), skipping already connected pairs.

    The rows in `connected` are known to share a component, rooted at the first of them. Every other tree is rooted at
    its first row.
    """
    frontier = list(connected)
    root = frontier[0] if frontier else None
    while len(unvisited):
        if not frontier:
            root = unvisited[0]
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        parent = frontier.pop()
        is_match = is_similar(parent, unvisited)
        if is_match.any():
            yield root, parent, unvisited[is_match]
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]


def find_spanning_links(
    members_df: DataFrame,
    comparer: Callable[[pa.Array], SimilarityPredicate],
    tile_bytes: int,
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as the full within-group similarity graph.

    The full graph is never materialized. `members_df` has `group`, `id` and a string or binary `payload`, and
    `comparer` builds a similarity predicate for a batch of payloads. Large groups are split into tiles, and one anchor
    row is replicated to every tile, so a dense cluster of similar rows is connected in a single pass. Only rows that
    were not connected to the anchor are then compared with the other tiles.
    """
    members_df = checkpoint(members_df).withColumn(
        "bytes", F.octet_length("payload") + _ROW_OVERHEAD_BYTES
    )
    required_tiles = F.ceil(F.sum("bytes") / tile_bytes)
    group_stats_df = members_df.groupBy("group").agg(
        F.least(required_tiles, F.count("*")).alias("closed_tiles"),
        F.min_by("id", F.xxhash64("id")).alias("anchor"),
    )
    large_groups_df = broadcast_if_small(
        group_stats_df.filter(F.col("closed_tiles") > 1)
    )

    is_anchor = F.col("id").eqNullSafe(F.col("anchor"))
    num_tiles = F.coalesce("closed_tiles", F.lit(1))
    assigned_tiles = F.when(is_anchor, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        F.array(assign_tile(num_tiles))
    )
    tiled_df = members_df.join(large_groups_df, "group", "left").withColumn(
        "low_tile", F.explode(assigned_tiles)
    )
    tile_roots_df = checkpoint(
        _find_cell_roots(
            tiled_df.withColumns({"high_tile": F.col("low_tile"), "open": ~is_anchor}),
            comparer,
        )
    )

    unanchored_df = tile_roots_df.join(large_groups_df, "group").filter(
        F.col("root") != F.col("anchor")
    )
    roots_df = tile_roots_df
    if not unanchored_df.isEmpty():
        unresolved_groups_df = unanchored_df.groupBy("group", "closed_tiles").agg(
            F.least(required_tiles, F.count("*")).alias("open_tiles")
        )
        open_flags_df = unanchored_df.select(
            "group", "id", F.lit(True).alias("open")
        ).distinct()
        flagged_df = members_df.join(
            broadcast_if_small(unresolved_groups_df), "group"
        ).join(open_flags_df, ["group", "id"], "left")
        roots_df = tile_roots_df.union(
            _find_cell_roots(pair_tiles(flagged_df.fillna({"open": False})), comparer)
        )
    return roots_df.filter(F.col("id") != F.col("root")).select(
        F.col("id").alias("src"), F.col("root").alias("dst")
    )


def _find_cell_roots(
    cells_df: DataFrame, comparer: Callable[[pa.Array], SimilarityPredicate]
) -> DataFrame:
    partitioned_df = repartition_by_cell(
        cells_df.select(*TILE_PAIR_KEYS, "id", "open", "bytes", "payload"),
        *TILE_PAIR_KEYS
    )
    return partitioned_df.mapInArrow(
        partial(_connect_cell_rows, comparer),
        "group long, id long, bytes int, root long",
    )


def _connect_cell_rows(
    comparer: Callable[[pa.Array], SimilarityPredicate],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in iter_group_batches(batches, TILE_PAIR_KEYS):
        is_similar = comparer(batch["payload"])
        ids = batch["id"].to_numpy()
        is_open = batch["open"].to_numpy(zero_copy_only=False)
        roots = ids.copy()
        for start, stop in pairwise(offsets):
            cell = np.arange(start, stop)
            for root, _, children in spanning_forest(
                cell[~is_open[cell]], cell[is_open[cell]], is_similar
            ):
                roots[children] = ids[root]
        yield batch.select(["group", "id", "bytes"]).append_column(
            "root", pa.array(roots)
        )
