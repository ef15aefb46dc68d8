"""Evaluation of past runs against actual customer spend in the following twelve months.

Only matured runs, whose twelve-month label window has closed, are used. Each customer is counted once per run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.defaults import LAST_MATURED_CUTOFF
from spendcast.evaluation import limits
from spendcast.features.labels import with_future_spend
from spendcast.functions.numbers import from_cents
from spendcast.operators.metrics import approximate_gini, compute_prediction_metrics
from spendcast.operators.ranking import decile, aggregate_by_score, with_running_totals
from spendcast.scoring.log import (
    get_max_scores,
    filter_finite_scores,
    filter_by_run_dates,
    filter_production_scores,
    collect_run_dates,
)
from spendcast.sources.tables import load


def join_scores_with_actuals(
    scores_df: DataFrame,
    invoice_lines_df: DataFrame,
    run_dates: Sequence[date],
    *run_cols: str
) -> DataFrame:
    """Return each customer's highest score per run on `run_dates`, with their actual spend as `future_cents`."""
    return with_future_spend(
        get_max_scores(
            filter_by_run_dates(scores_df, run_dates), "run_date", *run_cols
        ),
        "run_date",
        invoice_lines_df,
        run_dates,
    )


def compute_decile_lift(scores_df: DataFrame, invoice_lines_df: DataFrame) -> DataFrame:
    """Compute mean predicted and actual spend per run and score decile, and `lift` (actual mean / run's mean)."""
    realized_df = join_scores_with_actuals(
        scores_df, invoice_lines_df, collect_run_dates(scores_df)
    )
    deciles_df = (
        aggregate_by_score(
            realized_df, ["run_date"], "clv_prediction", cents="future_cents"
        )
        .groupBy("run_date", decile().alias("decile"))
        .agg(
            F.sum("row_count").alias("customer_count"),
            F.sum(F.col("clv_prediction") * F.col("row_count")).alias("predicted"),
            F.sum("cents").alias("cents"),
        )
    )
    run_window = Window.partitionBy("run_date")
    customer_count = F.col("customer_count")
    mean_actual = from_cents("cents") / customer_count
    run_mean = from_cents(F.sum("cents").over(run_window)) / F.sum(customer_count).over(
        run_window
    )
    return deciles_df.select(
        "run_date",
        "decile",
        customer_count,
        (F.col("predicted") / customer_count).alias("mean_prediction"),
        mean_actual.alias("mean_actual"),
        F.try_divide(mean_actual, run_mean).alias("lift"),
    )


def compute_gain_curve(scores_df: DataFrame, invoice_lines_df: DataFrame) -> DataFrame:
    """Compute the cumulative customer count and actual spend at or above each distinct score of the latest run."""
    realized_df = join_scores_with_actuals(
        scores_df, invoice_lines_df, collect_run_dates(scores_df)[-1:]
    )
    thresholds_df = realized_df.groupBy(F.col("clv_prediction").alias("threshold")).agg(
        F.count("*").alias("customers"), F.sum("future_cents").alias("cents")
    )
    return with_running_totals(
        thresholds_df, [], [F.desc("threshold")], customers="customers", cents="cents"
    ).select(
        "threshold",
        F.col("customers_through").alias("customers_reached"),
        from_cents("cents_through").alias("spend_reached"),
        (F.col("customers_through") / F.col("customers_total")).alias("customer_share"),
        F.try_divide("cents_through", "cents_total").alias("spend_share"),
    )


def compute_realized_errors(
    scores_df: DataFrame, invoice_lines_df: DataFrame
) -> DataFrame:
    """Compute error metrics and Gini per run and version. A run is `degraded` if it would fail the release gate."""
    run_cols = ["run_date", "run_kind", "model_version"]
    realized_df = join_scores_with_actuals(
        scores_df, invoice_lines_df, collect_run_dates(scores_df), *run_cols[1:]
    )
    spend_df = realized_df.withColumn("spend", from_cents("future_cents"))
    metrics_df = compute_prediction_metrics(
        spend_df, run_cols, "spend", "clv_prediction"
    )
    is_degraded = ~(limits.is_accurate("rmse") & limits.ranks_well("gini"))
    return metrics_df.withColumnRenamed("row_count", "customer_count").withColumn(
        "degraded", is_degraded
    )


def compute_country_gini(
    scores_df: DataFrame, invoice_lines_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Compute customer count, exact spend and a sort-free approximate Gini per run and non-null country."""
    group_cols = ["run_date", "run_kind", "country"]
    realized_df = join_scores_with_actuals(
        scores_df, invoice_lines_df, collect_run_dates(scores_df), "run_kind"
    )
    with_country_df = realized_df.join(
        profiles_df.select("customer_id", "country").dropna(), "customer_id"
    )
    return approximate_gini(
        with_country_df, group_cols, "future_cents", "clv_prediction"
    ).select(
        *group_cols,
        F.col("row_count").alias("customer_count"),
        from_cents("actual").alias("total_spend"),
        "gini"
    )


def lift_deciles(
    spark: SparkSession, data_dir: str, matured_until: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Compare predicted and actual spend by score decile for each matured production run."""
    scores_df = filter_production_scores(
        _load_matured_log(spark, data_dir, matured_until)
    )
    return compute_decile_lift(scores_df, load(spark, data_dir, "invoice_lines"))


def cumulative_gain_curve(
    spark: SparkSession, data_dir: str, matured_until: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Compute the share of actual spend captured at each score threshold of the latest matured production run."""
    scores_df = filter_production_scores(
        _load_matured_log(spark, data_dir, matured_until)
    )
    return compute_gain_curve(scores_df, load(spark, data_dir, "invoice_lines"))


def realized_error_monitor(
    spark: SparkSession, data_dir: str, matured_until: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Report the realized error and ranking quality of each matured run, to detect performance decay."""
    scores_df = filter_finite_scores(_load_matured_log(spark, data_dir, matured_until))
    return compute_realized_errors(scores_df, load(spark, data_dir, "invoice_lines"))


def approx_realized_gini(
    spark: SparkSession, data_dir: str, matured_until: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Estimate ranking quality (Gini) against actual spend for each matured run and country."""
    scores_df = filter_finite_scores(_load_matured_log(spark, data_dir, matured_until))
    return compute_country_gini(
        scores_df,
        load(spark, data_dir, "invoice_lines"),
        load(spark, data_dir, "customer_profiles"),
    )


def _load_matured_log(
    spark: SparkSession, data_dir: str, matured_until: date
) -> DataFrame:
    return load(spark, data_dir, "prediction_log").filter(
        F.col("run_date") <= matured_until
    )
