"""Customer-level agreement metrics for logged champion and challenger scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numbers import ceil_div
from spendcast.operators.ranking import with_tied_ranks
from spendcast.release.contest import SIDES
from spendcast.release.shadow import passes_shadow_test
from spendcast.scoring.log import (
    PRODUCTION_RUN,
    SHADOW_RUN,
    filter_finite_scores,
    filter_by_run_dates,
    collect_run_dates,
)
from spendcast.scoring.rankings import with_list_positions
from spendcast.session import checkpoint
from spendcast.sources.tables import load

TOP_PERCENTS = (1, 5, 10, 20, 50)


def pivot_scores_by_run_kind(prediction_log: DataFrame) -> DataFrame:
    """Return the max, sum and count of each model's scores per customer and run date, for dates with a shadow run."""
    scores = filter_finite_scores(prediction_log)
    shadow_date_scores = filter_by_run_dates(
        scores, collect_run_dates(scores.filter(F.col("run_kind") == SHADOW_RUN))
    )
    agg_exprs = []
    for role, run_kind in zip(SIDES, (PRODUCTION_RUN, SHADOW_RUN), strict=True):
        score = F.when(F.col("run_kind") == run_kind, F.col("clv_prediction"))
        agg_exprs += [
            F.max(score).alias(role),
            F.sum(score).alias(f"{role}_sum"),
            F.count(score).alias(f"{role}_rows"),
        ]
    return shadow_date_scores.groupBy("run_date", "customer_id").agg(*agg_exprs)


def compute_rank_correlations(paired_scores: DataFrame) -> DataFrame:
    """Compute the Spearman `rank_correlation` of champion and challenger scores per run date.

    Ties get their average rank. The result is null if either model's scores are constant.
    """
    for role in SIDES:
        ranked = with_tied_ranks(paired_scores, ["run_date"], role, "customer_id")
        paired_scores = ranked.withColumn(
            role, F.col("average_rank") - (F.col("group_size") + 1) / 2
        ).select(*paired_scores.columns)
    champion, challenger = map(F.col, SIDES)
    denominator = F.sqrt(F.sum(champion * champion) * F.sum(challenger * challenger))
    return paired_scores.groupBy("run_date").agg(
        F.try_divide(F.sum(champion * challenger), denominator).alias(
            "rank_correlation"
        )
    )


def compute_shadow_agreement(prediction_log: DataFrame) -> DataFrame:
    """Compute mean scores, customer coverage and pairwise agreement for dates with both production and shadow runs."""
    customer_scores = checkpoint(pivot_scores_by_run_kind(prediction_log))
    champion, challenger = map(F.col, SIDES)
    summary = customer_scores.groupBy("run_date").agg(
        *(
            F.try_divide(F.sum(f"{role}_sum"), F.sum(f"{role}_rows")).alias(
                f"{role}_mean"
            )
            for role in SIDES
        ),
        F.count_if(champion.isNotNull() & challenger.isNotNull()).alias("paired"),
        F.count_if(champion.isNotNull() & challenger.isNull()).alias("champion_only"),
        F.count_if(champion.isNull() & challenger.isNotNull()).alias("challenger_only"),
        F.avg(F.abs(champion - challenger)).alias("mean_abs_diff"),
    )
    comparable_runs = summary.dropna(subset=["champion_mean", "challenger_mean"])
    return comparable_runs.join(
        compute_rank_correlations(_select_paired_scores(customer_scores)),
        "run_date",
        "left",
    ).select(
        "run_date",
        "champion_mean",
        "challenger_mean",
        passes_shadow_test().alias("passed"),
        "paired",
        "champion_only",
        "challenger_only",
        "mean_abs_diff",
        "rank_correlation",
    )


def compute_segment_overlap(
    prediction_log: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute the overlap of the two models' top segments and each model's cutoff, per run date and segment size."""
    ranked = _select_paired_scores(pivot_scores_by_run_kind(prediction_log))
    for role in SIDES:
        ranked = with_list_positions(ranked.drop("group_size"), ["run_date"], role)
        ranked = ranked.withColumnRenamed("list_position", f"{role}_position")

    def is_in_segment(role: str) -> Column:
        return F.col(f"{role}_position") <= F.col("segment_size")

    overlap_count = F.count_if(is_in_segment("champion") & is_in_segment("challenger"))
    return (
        ranked.withColumn("top_percent", F.explode(F.lit(list(top_percents))))
        .withColumn(
            "segment_size", ceil_div(F.col("group_size") * F.col("top_percent"), 100)
        )
        .groupBy("run_date", "top_percent", "segment_size")
        .agg(
            overlap_count.alias("shared"),
            (overlap_count / F.col("segment_size")).alias("overlap"),
            *(
                F.min(F.when(is_in_segment(role), F.col(role))).alias(f"{role}_cutoff")
                for role in SIDES
            ),
        )
    )


def logged_shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged production and shadow runs by mean score, coverage and rank correlation."""
    return compute_shadow_agreement(load(spark, data_dir, "prediction_log"))


def top_segment_overlap(
    spark: SparkSession, data_dir: str, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Report the overlap between the champion's and challenger's top customers ahead of a canary campaign."""
    return compute_segment_overlap(
        load(spark, data_dir, "prediction_log"), top_percents
    )


def _select_paired_scores(customer_scores: DataFrame) -> DataFrame:
    return customer_scores.select("run_date", "customer_id", *SIDES).dropna()
