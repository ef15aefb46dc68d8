"""Tests for model evaluation: report output, quality gate thresholds, noise, calibration and bootstrap intervals."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from spendcast.evaluation.calibration import calibration_curve
from spendcast.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples


def read_json_document(directory):
    (path,) = Path(directory).glob("part-*")
    return json.loads(path.read_text())


def make_outcomes_df(spark, *pairs):
    rows = ({"outcome": outcome, "score": score} for outcome, score in pairs)
    return create_small_df(spark, rows, "outcome int, score double")


def test_calibration_assigns_boundary_score_to_lower_bin(spark):
    curve_df = calibration_curve(
        make_outcomes_df(spark, (0, 0.0), (1, 0.1), (1, 0.3), (1, 1.0)),
        "outcome",
        "score",
    )
    assert collect_sorted_tuples(curve_df) == [
        (0, 2, 0.5, 0.05),
        (2, 1, 1.0, 0.3),
        (9, 1, 1.0, 1.0),
    ]


@pytest.mark.parametrize(
    "pair", [(2, 0.5), (None, 0.5), (1, 1.01), (1, -0.1), (1, math.nan), (1, None)]
)
def test_calibration_rejects_invalid_outcomes_and_probabilities(spark, pair):
    with pytest.raises(SparkRuntimeException, match="must"):
        calibration_curve(make_outcomes_df(spark, pair), "outcome", "score").collect()
