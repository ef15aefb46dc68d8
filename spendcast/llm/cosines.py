"""Matrix kernels for the nearest-neighbour search. Each product is computed on one cell of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spendcast.llm.batches import iter_row_chunks, iter_group_batches
from spendcast.llm.groups import TILE_PAIR_KEYS, spanning_forest


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows, zero-padded to `width`. Vectors must be finite and non-zero."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def leaves_of(
    centre: np.ndarray,
    trees: range,
    depth: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append `leaves`: one hash code per tree, encoding the `vector`'s side of random hyperplanes through `centre`."""
    hyperplanes = np.hstack(
        [
            np.random.default_rng([seed, tree]).normal(size=(len(centre), depth))
            for tree in trees
        ]
    )
    for batch in iter_row_chunks(batches):
        sign_bits = (
            normalize_vectors(batch["vector"], len(centre)) - centre
        ) @ hyperplanes > 0
        leaf_codes = sign_bits.reshape(len(batch), len(trees), depth) @ 2 ** np.arange(
            depth
        )
        yield batch.append_column(
            "leaves", pa.array(list(leaf_codes), pa.list_(pa.int64()))
        )


def local_join(
    width: int,
    threshold: float,
    spare: int,
    most: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit neighbour candidates for each row in a cell: its matches at `threshold`, plus the `spare` next closest.

    A candidate's similarity must exceed `bar`, the cutoff for the row's neighbour list. A cell is a pair of tiles, and
    each row is compared with the other tile, or with its own if the tile is paired with itself. Pairs in which neither
    row is `fresh` were already compared and are skipped. A row with at least `most` `links` in the cell needs no
    neighbour list, and gets a single candidate to signal this. The edges of a spanning forest of the cell are flagged
    with `spans`, so an edge between two dense clusters is kept even if it appears in no neighbour list.
    """
    column_names = ["src", "dst", "cosine", "links", "spans"]
    for batch, offsets in iter_group_batches(batches, TILE_PAIR_KEYS):
        unit_vectors = normalize_vectors(batch["vector"], width)
        ids = batch["id"].to_numpy()
        cutoffs = batch["bar"].to_numpy()
        tile, low_tile, high_tile = (
            batch[name].to_numpy() for name in ("tile", "low_tile", "high_tile")
        )
        is_new = batch["fresh"].to_numpy(zero_copy_only=False)
        results = []
        for start, stop in pairwise(offsets):
            cell = slice(start, stop)
            cosines = unit_vectors[cell] @ unit_vectors[cell].T
            if low_tile[start] == high_tile[start]:
                np.fill_diagonal(cosines, -np.inf)
            else:
                cosines[tile[cell, None] == tile[cell]] = -np.inf
            adjacency = cosines >= threshold
            degrees = adjacency.sum(axis=1)
            num_candidates = np.where(
                degrees >= most, 1, np.minimum(degrees + spare, most)
            )
            nearest = np.argsort(-cosines, axis=1)[:, : num_candidates.max()]
            query_idx, rank = np.nonzero(
                np.arange(nearest.shape[1]) < num_candidates[:, None]
            )
            neighbour_idx = nearest[query_idx, rank]
            emit_mask = (
                cosines[query_idx, neighbour_idx] > cutoffs[cell][query_idx]
            ) & (is_new[cell][query_idx] | is_new[cell][neighbour_idx])
            emit_mask |= degrees[query_idx] >= most
            for is_spanning, (src, dst) in (
                (False, (query_idx[emit_mask], neighbour_idx[emit_mask])),
                (True, _spanning_pairs(adjacency)),
            ):
                results.append(
                    (
                        ids[cell][src],
                        ids[cell][dst],
                        cosines[src, dst],
                        degrees[src],
                        np.full(len(src), is_spanning),
                    )
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results, strict=True))), column_names
        )


def centres_of(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a `centre` in each `group`'s densest region by summing its highest-degree vector and its neighbours."""
    for batch, offsets in iter_group_batches(batches, ["group"]):
        centroids = []
        for unit_vectors in np.split(
            normalize_vectors(batch["vector"], width), offsets[1:-1]
        ):
            adjacency = (unit_vectors @ unit_vectors.T >= max(threshold, 0)) | np.eye(
                len(unit_vectors), dtype=bool
            )
            centroids.append(
                unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)
            )
        yield pa.record_batch(
            {"group": batch["group"].take(offsets[:-1]), "centre": centroids}
        )


def angles_to_centre(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `centre` with the `angle` between it and the row's `vector`."""
    for batch in iter_row_chunks(batches):
        cosines = (
            normalize_vectors(batch["vector"], width)
            * normalize_vectors(batch["centre"], width)
        ).sum(axis=1)
        yield batch.drop_columns("centre").append_column(
            "angle", pa.array(np.arccos(cosines.clip(-1, 1)))
        )


def count_links(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the `copies` of each row's matches in the other tile of a pair, or in its own tile for a self-pair."""
    for batch, offsets in iter_group_batches(batches, TILE_PAIR_KEYS):
        unit_vectors = normalize_vectors(batch["vector"], width)
        copies = batch["copies"].to_numpy()
        tile, low_tile, high_tile = (
            batch[name].to_numpy() for name in ("tile", "low_tile", "high_tile")
        )
        counts = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(offsets):
            cell = np.arange(start, stop)
            left = cell[tile[cell] == low_tile[start]]
            right = cell[tile[cell] == high_tile[start]]
            adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
                left[:, None] != right
            )
            counts[left], counts[right] = (
                adjacency @ copies[right],
                copies[left] @ adjacency,
            )
        yield pa.record_batch([batch["id"], counts], ["id", "n_links"]).filter(
            counts > 0
        )


def make_brute_force_counter(
    queries: pa.Table, width: int, threshold: float
) -> Callable:
    """Build a `mapInArrow` function that counts each query's matches within a partition, weighted by `copies`.

    Only other vectors with the same dimension as the query can match.
    """
    vectors = queries["vector"].combine_chunks()
    ids = queries["id"].to_numpy()
    dims = vectors.value_lengths().to_numpy()
    unit_vectors = normalize_vectors(vectors, width)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ids), np.int64)
        for batch in iter_row_chunks(batches):
            is_match = (
                unit_vectors @ normalize_vectors(batch["vector"], width).T >= threshold
            )
            is_match &= ids[:, None] != batch["id"].to_numpy()
            is_match &= dims[:, None] == batch["vector"].value_lengths().to_numpy()
            counts += is_match @ batch["copies"].to_numpy()
        yield pa.record_batch([ids, counts], ["id", "n_links"]).filter(counts > 0)

    return count_matches


def _spanning_pairs(adjacency: np.ndarray) -> np.ndarray:
    unvisited = np.flatnonzero(adjacency.any(axis=1))
    forest = spanning_forest(
        unvisited[:0], unvisited, lambda row, candidates: adjacency[row, candidates]
    )
    pairs = [(child, parent) for _, parent, children in forest for child in children]
    return np.array(pairs, np.int64).reshape(-1, 2).T
