"""Brute-force reference implementations of the library's Spark computations."""

import math

import numpy as np
import pandas as pd

from spendcast.schemas import FEATURES


def rmse(actuals, predictions):
    return math.sqrt(np.mean(np.square(np.subtract(actuals, predictions))))


def gini(actuals, predictions):
    actuals, count = np.asarray(actuals, dtype=float), len(actuals)
    ranks = pd.Series(predictions).rank(ascending=False).to_numpy()
    return (
        2 * np.sum(actuals * (count + 1 - ranks)) / (count * actuals.sum()) - 1
        if actuals.sum()
        else 0.0
    )


def predict(model, row, noise=None):
    """Score one row of unscaled features by traversing each tree from its root."""
    noise_by_feature = dict(zip(FEATURES, noise or [0.0] * len(FEATURES), strict=True))
    scaled = {
        entry["feature"]: (value - entry["mean"]) / entry["scale"]
        + noise_by_feature[entry["feature"]]
        for entry in model.scaler.entries()
        if (value := row[entry["feature"]]) is not None and math.isfinite(value)
    }
    nodes = {(node.tree, node.node): node for node in model.nodes}
    prediction = model.base_score
    for tree_id in range(model.tree_count):
        node = nodes[tree_id, 0]
        while node.leaf is None:
            goes_left = (
                scaled[node.feature] < node.threshold
                if node.feature in scaled
                else node.missing_left
            )
            node = nodes[tree_id, 2 * node.node + (1 if goes_left else 2)]
        prediction += node.leaf
    return prediction
