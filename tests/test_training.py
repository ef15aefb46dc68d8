"""Tests for train/test splits, scaling and the holdout accuracy of trained models."""

import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from spendcast.model.ensemble import ValueModel
from spendcast.schemas import TARGET
from spendcast.sources.tables import load, table_path
from spendcast.training.backtest import backtest_from_raw, run_backtest
from spendcast.training.fit import run_training, train_value_model
from spendcast.training.tuning import run_tuning, tune_tree_settings
from tests import brute_force
from tests.compare import assert_same_rows


def test_holdout_rows_do_not_leak_into_training(spark, awkward, tmp_path):
    def train(data_path, run_name):
        scored_df = run_training(
            spark,
            data=data_path,
            output=str(tmp_path / run_name),
            max_depth=3,
            tree_count=10,
        )
        test_ids = [row.row_id for row in scored_df.where("split = 'test'").collect()]
        return scored_df.where("split = 'train'").toArrow(), test_ids

    baseline_scores, holdout_ids = train(
        table_path(awkward, "labelled_features"), "before"
    )
    is_holdout = F.col("row_id").isin(holdout_ids)
    perturbed_cols = {
        name: F.when(is_holdout, 1e6).otherwise(F.col(name))
        for name in ("monetary", TARGET)
    }
    load(spark, awkward, "labelled_features").withColumns(perturbed_cols).write.parquet(
        str(tmp_path / "changed")
    )
    assert_same_rows(train(str(tmp_path / "changed"), "after")[0], baseline_scores)


def test_tuning_saves_all_cv_results_and_refitted_best_model(spark, awkward, out):
    run_tuning(
        spark,
        data=table_path(awkward, "labelled_features"),
        output=out,
        depths=[2, 2],
        tree_counts=[10, 20],
    )
    cv_results = spark.read.json(f"{out}/errors").orderBy("cv_rmse").collect()
    assert [result.chosen for result in cv_results] == [True, False]
    assert ValueModel.load(spark, f"{out}/model").tree_count == cv_results[0].tree_count


def test_backtest_gini_exceeds_threshold_on_following_year(spark, sample):
    scored_pdf = backtest_from_raw(spark, sample).toPandas()
    assert np.isfinite(scored_pdf.prediction).all() and scored_pdf.customer_id.is_unique
    trimmed_pdf = scored_pdf[scored_pdf[TARGET] < scored_pdf[TARGET].max()]
    assert brute_force.gini(scored_pdf[TARGET], scored_pdf.prediction) > 0.3
    assert brute_force.gini(trimmed_pdf[TARGET], trimmed_pdf.prediction) > 0.3


def test_backtest_does_not_leak_post_cutoff_data(spark, tiny, tmp_path, out):
    cutoff = date(2024, 7, 1)
    pre_cutoff_path = str(tmp_path / "past")
    load(spark, tiny, "invoice_lines").where(
        "invoice_date < '2024-07-01'"
    ).write.parquet(pre_cutoff_path)
    pre_cutoff_df = run_backtest(
        spark, invoices=pre_cutoff_path, output=str(tmp_path / "blind"), cutoff=cutoff
    )
    full_df = run_backtest(
        spark, invoices=table_path(tiny, "invoice_lines"), output=out, cutoff=cutoff
    )
    assert_same_rows(
        full_df.drop(TARGET).toArrow(), pre_cutoff_df.drop(TARGET).toArrow()
    )

    scored_pdf = full_df.toPandas()
    metrics = json.loads(next(Path(out, "metrics").glob("part-*")).read_text())
    assert metrics["rmse"] == pytest.approx(
        brute_force.rmse(scored_pdf[TARGET], scored_pdf.prediction)
    )
    assert metrics["gini"] == pytest.approx(
        brute_force.gini(scored_pdf[TARGET], scored_pdf.prediction)
    )


@pytest.mark.parametrize(
    "query", [train_value_model, tune_tree_settings, backtest_from_raw]
)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).count() == 0
