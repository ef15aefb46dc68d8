"""Vectorized tree traversal over an Arrow batch, using NumPy.

A tree is a (root, leaf values) pair. An internal node is (column, threshold, left, right), and a leaf is an index into
the leaf values. The module is pickled by value with each task, so executors do not need the package installed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.Array, num_features: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a (num_features, num_rows) matrix. Nulls become NaN."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features).T
    )


def scale(unscaled: np.ndarray, means: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Standardize a feature matrix. Missing and non-finite values become NaN."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(
            np.isfinite(unscaled), (unscaled - means[:, None]) / scales[:, None], np.nan
        )


def iter_staged_predictions(
    scaled: np.ndarray, base_score: float, trees: list
) -> Iterator[np.ndarray]:
    """Yield the predictions after 0, 1, 2, ... trees. The same array is updated in place and yielded at each step."""
    columns = _expand_missing_values(scaled)
    predictions = np.full(scaled.shape[1], base_score, dtype=np.float64)
    yield predictions
    for root, leaf_values in trees:
        predictions += leaf_values.take(find_leaf(root, columns))
        yield predictions


def compute_shapley_values(scaled: np.ndarray, trees: list) -> np.ndarray:
    """Compute exact Shapley values per feature and row, against a baseline whose scaled features are all 0.

    A coalition takes its features from the row and the rest from the baseline. It reaches a leaf if it contains every
    required feature (the baseline fails a split on the path) and no blocking feature (the row fails one). The required
    features share a positive contribution, and the blocking features a negative one, equal to the leaf value times the
    fraction of permutations in which all required features precede the blocking ones.
    """
    columns = _expand_missing_values(scaled)
    shap_values = np.zeros(scaled.shape)
    for root, leaf_values in trees:
        for leaf, path_splits in _iter_leaf_paths(root, len(scaled), {}):
            required = [
                feature
                for feature in path_splits
                if not _satisfies_splits(path_splits[feature], np.zeros(len(columns)))
            ]
            row_fails = {
                feature: ~_satisfies_splits(splits, columns)
                for feature, splits in path_splits.items()
            }
            optional = [feature for feature in path_splits if feature not in required]
            num_blocking = np.sum(
                [row_fails[feature] for feature in optional], axis=0, dtype=np.intp
            )
            binomials = np.array(
                [
                    math.comb(len(required) + count, count)
                    for count in range(len(optional) + 1)
                ]
            )
            contribution = (
                leaf_values[leaf]
                / binomials[num_blocking]
                * ~np.any([row_fails[feature] for feature in required], axis=0)
            )
            for feature in required:
                shap_values[feature] += contribution / len(required)
            for feature in optional:
                shap_values[feature] -= (
                    row_fails[feature] * contribution / np.maximum(num_blocking, 1)
                )
    return shap_values


def find_leaf(node, columns: np.ndarray):
    """Return the index of the leaf each row reaches from `node`, or a scalar if `node` is itself a leaf."""
    if not isinstance(node, tuple):
        return node
    column, threshold, left, right = node
    left = find_leaf(left, columns)
    right = find_leaf(right, columns)
    # Branchless select between left and right, which is several times faster than np.where on small integers.
    return right ^ ((left ^ right) * (columns[column] < threshold).view(np.uint8))


def _expand_missing_values(scaled: np.ndarray) -> np.ndarray:
    """Stack two copies of the features, with missing values as -inf (routed left) and then +inf (routed right)."""
    is_missing = np.isnan(scaled)
    return np.concatenate(
        [np.where(is_missing, -np.inf, scaled), np.where(is_missing, np.inf, scaled)]
    )


def _iter_leaf_paths(
    node, num_features: int, path_splits: dict
) -> Iterator[tuple[int, dict]]:
    """Yield each leaf with the splits on its path, as lists of (column, threshold, goes_left) keyed by feature."""
    if not isinstance(node, tuple):
        yield node, path_splits
        return
    column, threshold, *children = node
    for child, goes_left in zip(children, (True, False), strict=True):
        feature_splits = [
            *path_splits.get(column % num_features, ()),
            (column, threshold, goes_left),
        ]
        yield from _iter_leaf_paths(
            child, num_features, path_splits | {column % num_features: feature_splits}
        )


def _satisfies_splits(splits: list, columns: np.ndarray) -> np.ndarray:
    return np.all(
        [
            (columns[column] < threshold) == goes_left
            for column, threshold, goes_left in splits
        ],
        axis=0,
    )
