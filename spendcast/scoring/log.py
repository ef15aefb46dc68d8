"""Prediction log helpers. A run is identified by its date and kind: 'production', or 'shadow' for a challenger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import is_finite

PRODUCTION_RUN = "production"
SHADOW_RUN = "shadow"


def filter_finite_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the rows with a finite score."""
    return prediction_log.filter(is_finite("clv_prediction"))


def filter_production_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the finite scores from production runs."""
    return filter_finite_scores(prediction_log).filter(
        F.col("run_kind") == PRODUCTION_RUN
    )


def collect_run_dates(scores: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order. Filtering on them as literals enables predicate pushdown."""
    return sorted(
        run_date for (run_date,) in scores.select("run_date").distinct().collect()
    )


def filter_by_run_dates(scores: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the scores for the given run dates."""
    return scores.filter(F.col("run_date").isin(list(run_dates)))


def get_max_scores(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Return each customer's maximum score within each group defined by `group_cols`."""
    return scores.groupBy(*group_cols, "customer_id").agg(
        F.max("clv_prediction").alias("clv_prediction")
    )


def get_latest_run_scores(scores: DataFrame) -> DataFrame:
    """Return each customer's maximum score on the latest run date."""
    return get_max_scores(filter_by_run_dates(scores, collect_run_dates(scores)[-1:]))
