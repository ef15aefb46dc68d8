"""Retraining triggers that combine prediction drift and model decay alerts for each production run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import LAST_MATURED_CUTOFF
from spendcast.monitoring.prediction_drift import drift_reports
from spendcast.monitoring.realized import compute_realized_errors
from spendcast.operators.rules import broken_rules
from spendcast.operators.stability import alert_level
from spendcast.scoring.log import filter_production_scores, collect_run_dates
from spendcast.sources.tables import load, create_small_df


def build_retraining_alerts(
    prediction_log: DataFrame, invoice_lines: DataFrame, matured_until: date
) -> DataFrame:
    """Return each production run's drift from the first run, along with its `degraded` and `retrain` flags.

    Drift is measurable immediately and triggers retraining when high. Decay is measurable only after a run's
    12-month label window ends, so `degraded` is null for runs after `matured_until`.
    """
    scores = filter_production_scores(prediction_log)
    run_dates = collect_run_dates(scores)
    runs = create_small_df(
        prediction_log.sparkSession,
        ({"run_date": day} for day in run_dates),
        "run_date date",
    )
    drift = drift_reports(scores, min(run_dates, default=date.max)).select(
        "run_date", "prediction_drift.psi"
    )
    errors = compute_realized_errors(
        scores.filter(F.col("run_date") <= matured_until), invoice_lines
    )
    decay = errors.groupBy("run_date").agg(F.bool_or("degraded").alias("degraded"))

    drift_alerts = runs.join(drift, "run_date", "left").withColumn(
        "alert", alert_level("psi")
    )
    alerts = drift_alerts.join(decay, "run_date", "left")
    reasons = broken_rules(
        {"drift": F.col("alert") == "high", "decay": F.col("degraded")}
    )
    return alerts.select(
        "*", reasons.alias("reasons"), (reasons != "").alias("retrain")
    )


def retraining_triggers(
    spark: SparkSession, data_dir: str, matured_until: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Flag production runs that require retraining because of high prediction drift or degraded performance."""
    prediction_log = load(spark, data_dir, "prediction_log")
    invoice_lines = load(spark, data_dir, "invoice_lines")
    return build_retraining_alerts(prediction_log, invoice_lines, matured_until)
