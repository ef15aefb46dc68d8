"""Comparison of registered model versions: release gate, slice metrics, mean baseline and error by tree count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.evaluation import limits
from spendcast.evaluation.holdout import (
    by_slice,
    by_version,
    labelled_rows,
    version_table,
    with_profiles,
)
from spendcast.functions.columns import null_as_false
from spendcast.functions.times import timestamp_literal
from spendcast.model.ensemble import ValueModel, compute_staged_errors
from spendcast.model.registry import PRODUCTION, STAGING, Registry
from spendcast.operators.metrics import impact_ratio, compute_prediction_metrics, rmse
from spendcast.schemas import PROFILE_ATTRIBUTES, TARGET
from spendcast.session import checkpoint
from spendcast.sources.tables import load


def evaluate_gates(
    df: DataFrame, profiles_df: DataFrame, models: Sequence[ValueModel]
) -> DataFrame:
    """Return each version's three gate metrics, overfitting status, failed checks and pass/fail result."""
    scored_df = checkpoint(
        by_version(with_profiles(df, profiles_df), models, "country")
    )
    accuracy_df = compute_prediction_metrics(
        scored_df, ["model_version"], TARGET, "prediction"
    )
    known_country_df = scored_df.dropna(subset="country")
    country_means_df = known_country_df.groupBy("model_version", "country").agg(
        F.avg("prediction").alias("mean")
    )
    fairness_df = country_means_df.groupBy("model_version").agg(
        impact_ratio("mean").alias("impact_ratio")
    )

    versions_df = version_table(df.sparkSession, models)
    metrics_df = versions_df.join(accuracy_df, "model_version", "left").join(
        fairness_df, "model_version", "left"
    )
    overfitting_factor = F.try_divide("rmse", "train_rmse")
    failed_checks = limits.failed_checks("rmse", "gini", "impact_ratio")
    return metrics_df.fillna({"gini": 0.0}).select(
        "model_version",
        "rmse",
        "gini",
        "impact_ratio",
        overfitting_factor.alias("overfitting_factor"),
        limits.is_overfitting(overfitting_factor).alias("is_overfitting"),
        failed_checks.alias("failed_checks"),
        (failed_checks == "").alias("passed"),
    )


def evaluate_slices(
    df: DataFrame,
    profiles_df: DataFrame,
    models: Sequence[ValueModel],
    critical_country: str = limits.CRITICAL_COUNTRY,
    critical_gini: float = limits.CRITICAL_GINI,
) -> DataFrame:
    """Return RMSE and Gini per version for each country and channel, with a pass flag for the critical country."""
    keys = ["model_version", "attribute", "slice"]
    sliced_df = by_slice(
        by_version(with_profiles(df, profiles_df), models, *PROFILE_ATTRIBUTES)
    )
    is_critical = (F.col("attribute") == "country") & (
        F.col("slice") == critical_country
    )
    critical_ok = F.when(is_critical, F.col("gini") > critical_gini).alias(
        "critical_ok"
    )
    metrics_df = compute_prediction_metrics(sliced_df, keys, TARGET, "prediction")
    return metrics_df.select(*keys, "row_count", "rmse", "gini", critical_ok)


def evaluate_against_baseline(df: DataFrame, models: Sequence[ValueModel]) -> DataFrame:
    """Compare each version's RMSE at the latest event time with a baseline predicting the mean of all other rows."""
    latest_time = df.agg(F.max("event_time")).first()[0]
    is_test = (
        null_as_false(F.col("event_time") == timestamp_literal(latest_time))
        if latest_time
        else F.lit(False)
    )
    baseline = F.lit(df.filter(~is_test).agg(F.avg(TARGET)).first()[0]).cast("double")
    errors_df = (
        by_version(df.filter(is_test), models)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("test_rows"),
            rmse(TARGET, baseline).alias("baseline_rmse"),
            rmse(TARGET, "prediction").alias("rmse"),
        )
    )
    return (
        version_table(df.sparkSession, models)
        .join(errors_df, "model_version", "left")
        .fillna({"test_rows": 0})
        .select(
            "model_version",
            "test_rows",
            baseline.alias("baseline_value"),
            "baseline_rmse",
            "rmse",
        )
        .withColumn(
            "beats_baseline", null_as_false(F.col("rmse") < F.col("baseline_rmse"))
        )
    )


def compute_error_curves(df: DataFrame, models: Sequence[ValueModel]) -> DataFrame:
    """Return each version's RMSE after 0, 1, 2, ... trees. `is_best` marks the lowest; ties go to fewer trees."""
    rank_window = Window.partitionBy("model_version").orderBy("rmse", "tree_count")
    return compute_staged_errors(df, models, TARGET).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def registration_gate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model against the release gate on the same labelled rows."""
    models = Registry.of_tables(spark, data_dir).models()
    return evaluate_gates(
        labelled_rows(spark, data_dir),
        load(spark, data_dir, "customer_profiles"),
        models,
    )


def slice_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production and staging models within each country and acquisition channel."""
    registry = Registry.of_tables(spark, data_dir)
    models = [registry.in_stage(PRODUCTION), registry.in_stage(STAGING)]
    return evaluate_slices(
        labelled_rows(spark, data_dir),
        load(spark, data_dir, "customer_profiles"),
        models,
    )


def mean_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered model beats the historical mean target on the latest labelled rows."""
    return evaluate_against_baseline(
        labelled_rows(spark, data_dir), Registry.of_tables(spark, data_dir).models()
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered model's holdout RMSE after every tree, to show where more trees stop helping."""
    return compute_error_curves(
        labelled_rows(spark, data_dir), Registry.of_tables(spark, data_dir).models()
    )
