"""Streaming jobs over feature writes: feature store ingestion, rescoring and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.errors import MissingInputError
from spendcast.functions.features import has_label
from spendcast.functions.times import to_calendar_date
from spendcast.model.registry import PRODUCTION, Registry
from spendcast.monitoring.feature_drift import FeatureBaseline
from spendcast.operators.newest import get_latest_per_key
from spendcast.schemas import TABLE_SCHEMAS, with_id_type
from spendcast.session import new_run_dir
from spendcast.sources.exchange import read_training_file
from spendcast.sources.progress import Progress
from spendcast.sources.tables import (
    read_id_type,
    read_output,
    replace_partitions,
    table_path,
)
from spendcast.sources.upserts import KeyedTable
from spendcast.store.feature_store import FeatureStore
from spendcast.store.history import get_latest_snapshots
from spendcast.store.online import current_records_table
from spendcast.store.records import RECORD_ORDER, with_entry_texts
from spendcast.streaming.runner import (
    for_each_batch,
    read_stream,
    require_matching_checkpoint,
)

_SCORES_SCHEMA = "customer_id bigint, write_id bigint, event_time timestamp_ntz, model_version bigint, clv_prediction double"
_ALERTS_SCHEMA = (
    "event_date date, feature string, row_count bigint, psi double, alert string"
)


def run_store_stream(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append string-valued records to <target>/record_history by event date, and upsert each customer's latest record.

    Both writes are idempotent, so a batch that fails between them is recovered when it is replayed.
    """
    store = FeatureStore(spark, target)
    source_id_type = read_id_type(spark, source) or store.id_type
    store.admit(source_id_type)
    history_path = f"{target}/record_history"
    online_table = current_records_table(spark, target)
    require_matching_checkpoint(spark, history_path, progress)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        output_df = batch_df.withColumns(
            {"event_date": to_calendar_date("event_time"), "batch": F.lit(batch_no)}
        )
        replace_partitions(output_df, history_path, "event_date", "batch")
        online_table.upsert(get_latest_per_key(batch_df, ["customer_id"], RECORD_ORDER))

    source_df = read_stream(
        spark, source, "feature_records", files_per_batch, source_id_type
    )
    records_df = source_df.withColumn(
        "customer_id", F.col("customer_id").cast(store.id_type)
    )
    for_each_batch(records_df, write_batch, progress, continuous)
    history_df = read_output(
        spark,
        history_path,
        with_id_type(TABLE_SCHEMAS["feature_records"], store.id_type),
    )
    history_counts_df = history_df.groupBy("customer_id").agg(
        F.count("*").alias("history_count")
    )
    current_df = with_entry_texts(
        online_table.read(), ["frequency", "monetary"]
    ).select(
        "customer_id",
        "put_id",
        "event_time",
        F.size("entries").alias("entry_count"),
        "frequency_text",
        "monetary_text",
    )
    return current_df.join(history_counts_df, "customer_id")


def run_score_stream(
    spark: SparkSession,
    *,
    source: str,
    registry: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's production score as feature rows arrive. A backfill never overwrites a newer score."""
    model = Registry.open(spark, registry).in_stage(PRODUCTION)
    table = KeyedTable(
        spark,
        target,
        _SCORES_SCHEMA,
        keys=["customer_id"],
        newest_by=["event_time", "write_id"],
    )

    def upsert_scores(batch_df: DataFrame, _: int) -> None:
        score_cols = {
            "model_version": F.lit(model.version),
            "clv_prediction": model.predict(),
        }
        table.upsert(get_latest_snapshots(batch_df).withColumns(score_cols))

    snapshots_df = read_stream(spark, source, "feature_snapshots", files_per_batch)
    for_each_batch(snapshots_df, upsert_scores, progress, continuous)
    return table.read()


def run_drift_stream(
    spark: SparkSession,
    *,
    source: str,
    training_data: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain <target>/alerts with the drift of incoming feature rows from the training data, per day and feature.

    The baseline is fitted on the first run only and saved to <target>/baseline, since streaming counts use its bins.
    """

    def fit_and_save_baseline() -> None:
        fitted_baseline = FeatureBaseline.fit(
            read_training_file(spark, training_data).filter(has_label())
        )
        if not any(fitted_baseline.counts):
            raise MissingInputError(
                f"{training_data} has no labelled rows to take a baseline from"
            )
        fitted_baseline.save(spark, f"{target}/baseline")

    Progress(spark, target).run_once("baseline", fit_and_save_baseline)
    baseline = FeatureBaseline.load(spark, f"{target}/baseline")
    table = KeyedTable(
        spark, f"{target}/alerts", _ALERTS_SCHEMA, keys=["event_date", "feature"]
    )
    snapshots_df = read_stream(spark, source, "feature_snapshots", files_per_batch)
    daily_counts_df = baseline.daily_counts(snapshots_df)
    for_each_batch(
        daily_counts_df,
        lambda updates_df, _: table.upsert(baseline.alerts(updates_df)),
        progress,
        continuous,
    )
    return table.read()


def stream_online_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feature writes and return each customer's latest string-valued record and history row count."""
    source = table_path(data_dir, "feature_records")
    run_dir = new_run_dir(spark, "record-stream")
    return run_store_stream(
        spark, source=source, target=f"{run_dir}/store", progress=f"{run_dir}/progress"
    )


def stream_score_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feature rows and return each customer's latest production score."""
    run_dir = new_run_dir(spark, "score-stream")
    return run_score_stream(
        spark,
        source=table_path(data_dir, "feature_snapshots"),
        registry=table_path(data_dir, "model_versions"),
        target=f"{run_dir}/scores",
        progress=f"{run_dir}/progress",
    )


def stream_feature_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) and alert per day and feature for streamed rows vs. training data."""
    run_dir = new_run_dir(spark, "drift-stream")
    return run_drift_stream(
        spark,
        source=table_path(data_dir, "feature_snapshots"),
        training_data=table_path(data_dir, "labelled_features"),
        target=f"{run_dir}/drift",
        progress=f"{run_dir}/progress",
    )
