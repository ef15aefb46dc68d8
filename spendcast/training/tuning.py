"""Tune tree depth and tree count with k-fold cross-validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import named_struct
from spendcast.functions.features import has_label
from spendcast.model.boosting import TreeSettings, train_model
from spendcast.operators.metrics import rmse
from spendcast.operators.reshape import union_all_by_name
from spendcast.operators.split import fold_of
from spendcast.schemas import TARGET
from spendcast.session import checkpoint, new_run_dir, run_concurrently
from spendcast.sources.exchange import read_training_file, write_report
from spendcast.sources.tables import create_small_df, table_path, write_table

NUM_FOLDS = 3
# Candidate hyperparameters. Depths and tree counts are paired by position.
DEPTHS = (3, 5, 5)
TREE_COUNTS = (50, 100, 150)

_HYPERPARAM_COLS = ["max_depth", "tree_count"]
_CV_RESULTS_SCHEMA = "max_depth int, tree_count int, cv_rmse double, chosen boolean"


def with_folds(df: DataFrame, folds: int) -> DataFrame:
    """Add a `fold` column. All of a customer's rows share a fold to prevent leakage between training and validation."""
    customer_fold = fold_of("customer_id", folds)
    row_fold = fold_of("row_id", folds)
    return df.withColumn(
        "fold",
        F.when(F.col("customer_id").isNotNull(), customer_fold).otherwise(row_fold),
    )


def predict_out_of_fold(
    df: DataFrame, candidates: Sequence[tuple[int, int]], folds: int
) -> DataFrame:
    """Return one `prediction` per row and (depth, tree count) candidate, from a model trained on the other folds.

    Candidates with the same depth share a training run, since a smaller ensemble is a prefix of a larger one.
    """
    max_trees_by_depth = dict(sorted(candidates))
    model_keys = [
        (fold, depth) for fold in range(1, folds + 1) for depth in max_trees_by_depth
    ]
    training_tasks = (
        partial(
            train_model,
            df.filter(F.col("fold") != fold),
            TreeSettings(depth, max_trees_by_depth[depth]),
        )
        for fold, depth in model_keys
    )
    models = dict(
        zip(model_keys, run_concurrently(df.sparkSession, *training_tasks), strict=True)
    )

    def predict_fold(fold: int) -> DataFrame:
        prediction_structs = [
            named_struct(
                max_depth=depth,
                tree_count=tree_count,
                prediction=models[fold, depth].first_trees(tree_count).predict(),
            )
            for depth, tree_count in candidates
        ]
        scored_df = df.filter(F.col("fold") == fold).select(
            "row_id", "fold", TARGET, F.array(*prediction_structs).alias("results")
        )
        return scored_df.select("row_id", "fold", TARGET, F.inline("results"))

    return union_all_by_name(*map(predict_fold, range(1, folds + 1)))


def run_tuning(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate (depth, tree count) pairs, save their RMSE, and refit the best candidate on all rows.

    Writes <output>/predictions, <output>/errors and <output>/model. Ties are broken in favour of fewer trees.
    """
    labelled_df = checkpoint(
        with_folds(read_training_file(spark, data).filter(has_label()), folds)
    )
    candidates = sorted(set(zip(depths, tree_counts, strict=True)))
    predictions_df = write_table(
        predict_out_of_fold(labelled_df, candidates, folds), f"{output}/predictions"
    )

    cv_results = (
        predictions_df.groupBy(*_HYPERPARAM_COLS)
        .agg(rmse(TARGET, "prediction").alias("cv_rmse"))
        .collect()
    )
    best = min(
        cv_results,
        key=lambda row: (row.cv_rmse, row.tree_count, row.max_depth),
        default=None,
    )
    cv_results_df = create_small_df(
        spark,
        (row.asDict() | {"chosen": row is best} for row in cv_results),
        _CV_RESULTS_SCHEMA,
    )
    write_report(cv_results_df, f"{output}/errors")
    if best:
        train_model(labelled_df, TreeSettings(best.max_depth, best.tree_count)).save(
            spark, f"{output}/model"
        )
    joined_df = predictions_df.join(cv_results_df, _HYPERPARAM_COLS)
    return joined_df.select(
        "row_id", *_HYPERPARAM_COLS, "fold", TARGET, "prediction", "cv_rmse", "chosen"
    )


def tune_tree_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's out-of-fold predictions for three candidates, with their RMSE and the best flagged."""
    return run_tuning(
        spark,
        data=table_path(data_dir, "labelled_features"),
        output=new_run_dir(spark, "tuning"),
    )
