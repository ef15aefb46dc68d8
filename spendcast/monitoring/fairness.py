"""Disparate impact in live scores: how mean predictions differ between customer groups within a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.evaluation import limits
from spendcast.evaluation.holdout import by_slice
from spendcast.operators.metrics import impact_ratio
from spendcast.scoring.log import filter_finite_scores
from spendcast.sources.tables import load

# Scores below this magnitude are summed as decimals; the sum cannot overflow with fewer than ten billion scores.
_MAX_EXACT_SCORE = 1e10


def compute_group_fairness(log_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return the groups with the highest and lowest mean score, and their impact ratio, per run and profile attribute.

    Ties are broken by group name; means come from exact sums, so rounding error cannot decide a tie. Scores are
    pre-aggregated per customer before the join to avoid hot keys.
    """
    group_cols = ["run_date", "run_kind", "attribute"]
    score = F.col("clv_prediction")
    customer_totals_df = (
        filter_finite_scores(log_df)
        .groupBy("run_date", "run_kind", "customer_id")
        .agg(
            F.sum(
                F.when(F.abs(score) < _MAX_EXACT_SCORE, score)
                .otherwise(0)
                .cast("decimal(28, 18)")
            ).alias("exact"),
            F.sum(F.when(F.abs(score) >= _MAX_EXACT_SCORE, score).otherwise(0)).alias(
                "huge"
            ),
            F.count("*").alias("scores"),
            F.min(score).alias("least"),
            F.max(score).alias("greatest"),
        )
    )
    mean = (F.sum("exact") / F.sum("scores")).cast("double") + F.sum("huge") / F.sum(
        "scores"
    )
    mean = F.when(F.min("least") == F.max("greatest"), F.min("least")).otherwise(mean)
    group_means_df = (
        by_slice(customer_totals_df.join(profiles_df, "customer_id"))
        .groupBy(*group_cols, "slice")
        .agg(mean.alias("mean"))
    )
    disparity_df = group_means_df.groupBy(*group_cols).agg(
        F.count("*").alias("group_count"),
        F.min(F.struct(-F.col("mean"), "slice"))["slice"].alias("top_group"),
        F.max("mean").alias("top_mean"),
        F.min(F.struct("mean", "slice"))["slice"].alias("bottom_group"),
        F.min("mean").alias("bottom_mean"),
        impact_ratio("mean").alias("impact_ratio"),
    )
    return disparity_df.withColumn("fair", limits.is_fair("impact_ratio"))


def fairness_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the countries and acquisition channels with the highest and lowest mean prediction in each run."""
    return compute_group_fairness(
        load(spark, data_dir, "prediction_log"),
        load(spark, data_dir, "customer_profiles"),
    )
