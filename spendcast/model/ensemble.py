"""A gradient-boosted tree model bundled with its scaler, with predictions exposed as Spark columns.

Expressed as CASE expressions, a model's thousands of nodes would exceed whole-stage code generation limits. Trees are
evaluated on Arrow batches instead, with no shuffle; a model is a few hundred kilobytes regardless of data size.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.features import feature_array
from spendcast.model import tree_walk
from spendcast.model.scaler import Scaler
from spendcast.schemas import FEATURES, TABLE_SCHEMAS
from spendcast.sources import folders
from spendcast.sources.tables import read_table, create_small_df, write_table

cloudpickle.register_pickle_by_value(tree_walk)

_ENSEMBLE_SUBDIR = "ensemble"


class Node(NamedTuple):
    """A leaf, or a split that routes scaled values below `threshold` from node k to 2k + 1 and others to 2k + 2."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class ValueModel:
    """Predicts a customer's spend in the next 12 months as `base_score` plus one leaf value from each tree."""

    scaler: Scaler
    base_score: float
    nodes: tuple[Node, ...]
    train_rmse: float | None = None
    version: int | None = None

    @classmethod
    def from_row(cls, row: Mapping) -> "ValueModel":
        """Build a model from a registry row."""
        nodes = tuple(Node(**node) for node in row["nodes"])
        scaler = Scaler.from_entries(row["scaler"])
        return cls(
            scaler, row["base_score"], nodes, row["train_rmse"], row["model_version"]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValueModel":
        """Load a model written by `save`."""
        (row,) = (
            read_table(spark, f"{path}/{_ENSEMBLE_SUBDIR}", "model_versions")
            .toArrow()
            .to_pylist()
        )
        return cls.from_row(row)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a saved model exists at `path`."""
        return not folders.is_file(spark, path) and folders.exists(
            spark, f"{path}/{_ENSEMBLE_SUBDIR}"
        )

    def to_row(self) -> dict:
        """Serialize the model to its fields of a registry row."""
        return {
            "model_version": self.version,
            "train_rmse": self.train_rmse,
            "base_score": self.base_score,
            "scaler": self.scaler.entries(),
            "nodes": [node._asdict() for node in self.nodes],
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, scaler and training error as a single row, so they cannot get out of sync."""
        write_table(
            create_small_df(spark, [self.to_row()], TABLE_SCHEMAS["model_versions"]),
            f"{path}/{_ENSEMBLE_SUBDIR}",
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in the order expected in input arrays."""
        return self.scaler.features

    @property
    def baseline_prediction(self) -> float:
        """The prediction for a customer whose features all equal the scaler's means."""
        *_, predictions = tree_walk.iter_staged_predictions(
            np.zeros((len(self.features), 1)), self.base_score, self._trees
        )
        return float(predictions[0])

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len({node.tree for node in self.nodes})

    def first_trees(self, num_trees: int) -> "ValueModel":
        """Return a copy of the model truncated to its first `num_trees` trees."""
        return replace(
            self,
            nodes=tuple(node for node in self.nodes if node.tree < num_trees),
            train_rmse=None,
        )

    def predict(
        self, features: Column | None = None, noise: Column | None = None
    ) -> Column:
        """Return the prediction for an array of unscaled features, which defaults to the row's feature columns.

        Null and non-finite features are treated as missing. `noise` is an array added to the features after scaling.
        """
        staged_predict = self._stages
        num_features = len(self.scaler.features)

        def predict_batch(*arrays):
            *_, predictions = staged_predict(
                *(tree_walk.to_matrix(array, num_features) for array in arrays)
            )
            return pa.array(predictions)

        features = feature_array(self.scaler.features) if features is None else features
        return F.arrow_udf(predict_batch, "double")(
            features, *([] if noise is None else [noise])
        )

    def predict_with_each_zeroed(self) -> Column:
        """Return an array of feature-ablation predictions, where element k has the row's k-th feature set to 0."""
        staged_predict = self._stages
        num_features = len(self.scaler.features)

        def predict_batch(features):
            unscaled = tree_walk.to_matrix(features, num_features)
            ablated_predictions = []
            for zero_mask in np.eye(num_features, dtype=bool):
                *_, predictions = staged_predict(
                    np.where(zero_mask[:, None], 0.0, unscaled)
                )
                ablated_predictions.append(predictions)
            offsets = np.arange(len(features) + 1, dtype=np.int32) * num_features
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(ablated_predictions).ravel()
            )

        return F.arrow_udf(predict_batch, "array<double>")(
            feature_array(self.scaler.features)
        )

    def contributions(self, features: Column) -> Column:
        """Return the Shapley values for an array of unscaled features, relative to `baseline_prediction`."""
        (means, scales), trees = self._scaling, self._trees

        def explain_batch(arrays):
            scaled = tree_walk.scale(
                tree_walk.to_matrix(arrays, len(means)), means, scales
            )
            offsets = np.arange(len(arrays) + 1, dtype=np.int32) * len(means)
            return pa.ListArray.from_arrays(
                offsets, tree_walk.compute_shapley_values(scaled, trees).T.ravel()
            )

        return F.arrow_udf(explain_batch, "array<double>")(features)

    @property
    def _scaling(self) -> np.ndarray:
        return np.array([self.scaler.means, self.scaler.scales], dtype=np.float64)

    @cached_property
    def _trees(self) -> list[tuple]:
        nodes_by_tree = groupby(
            sorted(self.nodes, key=lambda node: node.tree), key=lambda node: node.tree
        )
        return [
            _build_nested_tree({node.node: node for node in nodes}, self.features)
            for _, nodes in nodes_by_tree
        ]

    @cached_property
    def _stages(self):
        """A closure that maps an unscaled feature matrix to its staged predictions and captures only NumPy data."""
        (means, scales), base_score, trees = self._scaling, self.base_score, self._trees

        def staged_predict(unscaled, noise=0):
            return tree_walk.iter_staged_predictions(
                tree_walk.scale(unscaled, means, scales) + noise, base_score, trees
            )

        return staged_predict


def compute_staged_errors(
    df: DataFrame, models: Sequence[ValueModel], target_col: str
) -> DataFrame:
    """Compute the `rmse` of each registered model at every `tree_count`, in a single pass over `df`.

    Squared errors are pre-aggregated per partition, so each task emits one row per model and tree, not per input row.
    """
    predictors_by_version = {model.version: model._stages for model in models}

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        sse_by_version = dict.fromkeys(predictors_by_version, 0.0)
        for batch in batches:
            row_count += batch.num_rows
            unscaled, actual = (
                tree_walk.to_matrix(batch["features"], len(FEATURES)),
                batch["actual"].to_numpy(),
            )
            for version, staged_predict in predictors_by_version.items():
                sse_by_version[version] += np.array(
                    [
                        np.square(actual - predicted).sum()
                        for predicted in staged_predict(unscaled)
                    ]
                )
        if row_count:
            for version, sse in sse_by_version.items():
                yield pa.RecordBatch.from_pylist(
                    [{"model_version": version, "row_count": row_count, "errors": sse}]
                )

    input_df = df.select(
        feature_array().alias("features"), F.col(target_col).alias("actual")
    )
    partial_sums_df = input_df.mapInArrow(
        sum_squared_errors,
        "model_version bigint, row_count bigint, errors array<double>",
    )
    return (
        partial_sums_df.select(
            "model_version",
            "row_count",
            F.posexplode("errors").alias("tree_count", "error"),
        )
        .groupBy("model_version", "tree_count")
        .agg(F.sqrt(F.sum("error") / F.sum("row_count")).alias("rmse"))
    )


def _build_nested_tree(
    nodes_by_id: Mapping[int, Node], features: Sequence[str]
) -> tuple:
    """Convert one tree's nodes to the nested representation used by `tree_walk`."""
    leaf_values = []
    leaf_index_type = np.min_scalar_type(len(nodes_by_id)).type

    def visit(node_id: int):
        node = nodes_by_id[node_id]
        if node.leaf is not None:
            leaf_values.append(node.leaf)
            return leaf_index_type(len(leaf_values) - 1)
        column = features.index(node.feature) + (
            0 if node.missing_left else len(features)
        )
        return column, node.threshold, visit(2 * node_id + 1), visit(2 * node_id + 2)

    return visit(0), np.array(leaf_values)
