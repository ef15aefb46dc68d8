"""Tests for model predictions, the scaler, boosting and the model registry."""

import math

import pytest

from spendcast.errors import CheckFailedError, MissingInputError
from spendcast.model.ensemble import ValueModel
from spendcast.model.registry import Registry
from spendcast.model.scaler import Scaler
from spendcast.operators.metrics import rmse
from spendcast.sources.tables import load
from tests import brute_force
from tests.compare import collect_sorted_tuples
from tests.tables import append_parquet_file, make_df, make_stump_model


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_predictions_match_brute_force_tree_traversal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for model in Registry.of_tables(spark, data_dir).models():
        for row in (
            load(spark, data_dir, "regression_cases")
            .withColumn("prediction", model.predict())
            .collect()
        ):
            assert row.prediction == brute_force.predict(model, row)


def test_scaler_uses_population_stddev_and_handles_constant_features(spark):
    train_df = make_df(
        spark,
        "labelled_features",
        [{"recency": value, "frequency": 7} for value in (10, 30, None)],
    )
    scaler = Scaler.fit(train_df)
    test_df = make_df(
        spark, "labelled_features", [{"recency": 40, "frequency": 9, "monetary": 1.0}]
    )
    assert collect_sorted_tuples(test_df.select(*scaler.scaled_columns()[:3])) == [
        (2.0, 2.0, None)
    ]


def test_registry_registers_idempotently_and_archives_on_stage_transition(
    spark, tmp_path, out
):
    versions = [
        make_stump_model(1, "Production"),
        make_stump_model(4, "Production", low=1.0),
        make_stump_model(2, "Staging", low=2.0),
    ]
    exported_registry = Registry.open(
        spark, append_parquet_file(tmp_path / "export", "model_versions", versions)
    )
    assert exported_registry.in_stage("Production").version == 4
    with pytest.raises(MissingInputError):
        exported_registry.in_stage("Ready-for-Canary")
    with pytest.raises(CheckFailedError, match="read-only"):
        exported_registry.move(2, "Production")

    registry = exported_registry.copy_to(out)
    model = ValueModel.from_row(make_stump_model(None, None, low=3.0))
    assert [
        registry.register(model),
        exported_registry.copy_to(out).register(model),
    ] == [5, 5]
    registry.move(2, "Production", archive_others=True)
    assert Registry.open(spark, out).stages() == {
        1: "Archived",
        2: "Production",
        4: "Archived",
        5: "None",
    }
