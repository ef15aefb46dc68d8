"""Deduplicate events resent by producers. The job fails if a batch is out of order by arrival time and sequence number.

    <target>/status=<kept|resend|late|rejected>/day=<date>/batch=<n>  typed; late and rejected rows retain their payload

A resend has the same id and timestamp as the original, and is classified as late if it arrives more than a day after
that timestamp. The deduplication state is therefore just the last day of the `kept` partition: there is no separate
state store to grow, and it survives restarts. Spark's built-in deduplication is unsuitable because it keeps an
arbitrary duplicate within a batch, and a single fast producer clock would advance its watermark past all other events.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.times import to_calendar_date, timestamp_literal, span
from spendcast.operators.skew import repartition_for_write, without_known_keys
from spendcast.quality.events import MAX_DELAY
from spendcast.session import new_run_dir
from spendcast.sources import folders
from spendcast.sources.tables import read_output, replace_partitions, table_path
from spendcast.streaming.arrivals import ArrivalTracker
from spendcast.streaming.landing import PARSED_MESSAGES, parse_messages
from spendcast.streaming.runner import (
    for_each_batch,
    read_stream,
    require_matching_checkpoint,
)

_EVENT_KEY = ["event_id", "event_timestamp"]
_CLASSIFIED_MESSAGES_SCHEMA = f"{PARSED_MESSAGES}, day date, batch bigint"


def sort_batch(
    target: str, order: ArrivalTracker, messages: DataFrame, batch_no: int
) -> None:
    """Classify and write a batch's messages. A replay overwrites its own partitions and ignores them as history."""
    order.check(messages, batch_no, "sequence_no")
    is_late = F.col("event_timestamp") < F.col("arrived_at") - span(MAX_DELAY)
    status = (
        F.when(~F.col("is_object"), "rejected").when(is_late, "late").otherwise("kept")
    )
    payload = F.when(F.col("status") != "kept", F.col("payload"))
    parsed_df = (
        parse_messages(messages)
        .withColumn("status", status)
        .withColumn("payload", payload)
        .drop("is_object")
    )
    parsed_df.persist()
    try:
        is_dedup_candidate = (
            (F.col("status") == "kept")
            & F.col("event_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        )
        originals_df = _find_first_occurrences(
            parsed_df.filter(is_dedup_candidate), target, batch_no
        ).withColumn("is_original", F.lit(True))
        event_time = F.when(F.col("status") == "kept", F.col("event_timestamp"))
        classified_df = parsed_df.join(originals_df, "sequence_no", "left").withColumns(
            {
                "status": F.when(
                    is_dedup_candidate & F.col("is_original").isNull(), "resend"
                ).otherwise(F.col("status")),
                "day": to_calendar_date(F.coalesce(event_time, "arrived_at")),
                "batch": F.lit(batch_no),
            }
        )
        repartitioned_df = repartition_for_write(
            classified_df.drop("is_original"), ["status", "day"], ["sequence_no"]
        )
        replace_partitions(repartitioned_df, target, "status", "day", "batch")
    finally:
        parsed_df.unpersist()


def run_deduplication(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify raw event messages as kept, resend (duplicate), late or rejected (unparseable)."""
    require_matching_checkpoint(spark, target, progress)
    messages = read_stream(spark, source, "event_messages", files_per_batch)
    for_each_batch(
        messages,
        partial(sort_batch, target, ArrivalTracker(spark, progress)),
        progress,
        continuous,
    )
    return read_output(spark, target, _CLASSIFIED_MESSAGES_SCHEMA).select(
        "sequence_no", *_EVENT_KEY, "status"
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw event message with its status: kept, resend, late or rejected."""
    source = table_path(data_dir, "event_messages")
    run_dir = new_run_dir(spark, "dedup")
    return run_deduplication(
        spark, source=source, target=f"{run_dir}/events", progress=f"{run_dir}/progress"
    )


def _find_first_occurrences(
    events_df: DataFrame, target: str, batch_no: int
) -> DataFrame:
    """Return the `sequence_no` of each event's first message, excluding events already kept by an earlier batch.

    Joining back on `sequence_no` instead of the event key avoids skew when one event is resent many times.
    """
    spark = events_df.sparkSession
    first_sequence_no = F.min_by("sequence_no", F.struct("arrived_at", "sequence_no"))
    first_occurrences_df = events_df.groupBy(*_EVENT_KEY).agg(
        first_sequence_no.alias("sequence_no")
    )
    existing_partitions = folders.list_children(spark, f"{target}/status=kept")
    daily_min_times = (
        events_df.groupBy(to_calendar_date("event_timestamp"))
        .agg(F.min("event_timestamp"))
        .collect()
        if existing_partitions
        else []
    )
    min_time_by_path = {
        f"{target}/status=kept/day={day}": min_time
        for day, min_time in daily_min_times
        if f"day={day}" in existing_partitions
    }
    if min_time_by_path:
        history_df = (
            spark.read.schema(_CLASSIFIED_MESSAGES_SCHEMA)
            .option("basePath", target)
            .parquet(*min_time_by_path)
        )
        recent_df = history_df.filter(
            (F.col("batch") < batch_no)
            & (
                F.col("event_timestamp")
                >= timestamp_literal(min(min_time_by_path.values()))
            )
        )
        first_occurrences_df = without_known_keys(
            first_occurrences_df, recent_df, _EVENT_KEY
        )
    return first_occurrences_df.select("sequence_no")
