"""Streaming jobs over landed site events: daily metrics per customer, and sessionization.

An event is included only if it arrives 0 to 24 hours after its event time. With batches in arrival order, this bounds
how far back a new event can affect results, and therefore the state size. An out-of-order batch fails the job.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.features.site import (
    SESSION_GAP,
    is_cart_addition,
    known_events,
    session_counts,
)
from spendcast.functions.times import to_calendar_date, timestamp_literal, span
from spendcast.operators.reshape import union_all_by_name
from spendcast.operators.sessions import build_partial_sessions, merge_partial_sessions
from spendcast.quality.events import MAX_DELAY
from spendcast.session import checkpoint, new_run_dir
from spendcast.sources import folders
from spendcast.sources.tables import read_output, table_path, write_table
from spendcast.sources.upserts import KeyedTable
from spendcast.streaming.arrivals import ArrivalTracker, track_arrivals
from spendcast.streaming.distinct import deduplicate_stream
from spendcast.streaming.runner import (
    for_each_batch,
    read_stream,
    require_matching_checkpoint,
)

_DAY = timedelta(days=1)
# Events for a given day can arrive up to 24 hours after that day ends.
_DAY_WATERMARK = ("day_start", f"{(_DAY + MAX_DELAY).total_seconds():.0f} seconds")
_DAILY_SCHEMA = """
    customer_id bigint, event_date date, event_count bigint, session_count bigint, avg_session_duration double,
    add_to_cart_count bigint"""
_SESSIONS_SCHEMA = """
    customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint,
    add_to_cart_count bigint"""


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return events from known customers that arrived 0 to 24 hours after their event time."""
    arrived_at = F.col("arrived_at")
    return known_events(events).filter(
        F.col("event_timestamp").between(arrived_at - span(MAX_DELAY), arrived_at)
    )


def aggregate_daily_behavior(
    events: DataFrame, *monitor_streams: DataFrame
) -> DataFrame:
    """Aggregate a stream per customer and day: event count, exact distinct sessions, mean duration, cart additions.

    `monitor_streams` emit no rows and are unioned in so that they execute with every micro-batch.
    """
    seconds_per_day = int(_DAY.total_seconds())
    day_start = F.timestamp_seconds(
        F.unix_date("event_date").cast("bigint") * seconds_per_day
    )
    on_time_df = (
        filter_on_time_events(events)
        .withColumn("event_date", to_calendar_date("event_timestamp"))
        .withColumn("day_start", day_start)
    )
    group_cols = ["customer_id", "event_date", "day_start"]
    combined_df = union_all_by_name(
        on_time_df.select(
            *group_cols, "event_timestamp", "session_duration_seconds", "event_type"
        ).withWatermark(*_DAY_WATERMARK),
        deduplicate_stream(
            on_time_df.select(*group_cols, "session_id"), _DAY_WATERMARK
        ),
        *monitor_streams,
    )
    daily_df = combined_df.groupBy(*group_cols).agg(
        F.count("event_timestamp").alias("event_count"),
        F.count("session_id").alias("session_count"),
        F.coalesce(F.avg("session_duration_seconds"), F.lit(0.0)).alias(
            "avg_session_duration"
        ),
        F.count_if(is_cart_addition()).alias("add_to_cart_count"),
    )
    return daily_df.drop("day_start")


def run_daily_behavior(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of event counts, session counts, mean duration and cart additions per customer and day."""
    table = KeyedTable(spark, target, _DAILY_SCHEMA, keys=["customer_id", "event_date"])
    events = read_stream(spark, source, "behavior_events", files_per_batch)
    monitor_stream, arrivals = track_arrivals(events)

    def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
        arrivals.value = []
        updates_df = checkpoint(updates_df)
        ArrivalTracker(spark, progress).advance(batch_no, arrivals.value)
        table.upsert(updates_df)

    for_each_batch(
        aggregate_daily_behavior(events, monitor_stream),
        upsert_batch,
        progress,
        continuous,
    )
    return table.read()


def extend_sessions(
    target: str, order: ArrivalTracker, events: DataFrame, batch_no: int
) -> None:
    """Merge a batch's events into the previous batch's open sessions and write the result to <target>/batch=<n>.

    A session is closed once no on-time event can extend it. `session_window` is unsuitable because it emits a session
    only after it closes and shuffles all of a customer's events to a single task.
    """
    spark = events.sparkSession
    batch_dir = _batch_dir(target, batch_no)
    last_batch_no = _last_completed_batch(spark, target)
    last_arrival = order.check(events, batch_no)
    if last_arrival is None or last_batch_no == batch_no:
        return
    count_aggs = session_counts()
    partial_sessions_df = build_partial_sessions(
        filter_on_time_events(events),
        "customer_id",
        "event_timestamp",
        SESSION_GAP,
        **count_aggs,
    )
    open_sessions_df = read_output(
        spark, f"{_batch_dir(target, last_batch_no)}/state=open", _SESSIONS_SCHEMA
    )
    sessions_df = merge_partial_sessions(
        partial_sessions_df.unionByName(open_sessions_df),
        "customer_id",
        SESSION_GAP,
        list(count_aggs),
    )
    is_closed = F.col("session_end") < timestamp_literal(
        last_arrival - MAX_DELAY - SESSION_GAP
    )
    state = F.when(is_closed, "closed").otherwise("open")
    write_table(
        sessions_df.drop("session_no").withColumn("state", state), batch_dir, "state"
    )
    folders.write_success_marker(spark, batch_dir)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read each session once: closed sessions from all completed batches, plus open sessions from the latest one."""
    last_batch_no = _last_completed_batch(spark, target)
    sessions_df = read_output(
        spark, target, f"{_SESSIONS_SCHEMA}, batch bigint, state string"
    )
    return sessions_df.filter(
        f"batch = {last_batch_no} OR (batch < {last_batch_no} AND state = 'closed')"
    ).drop("batch", "state")


def run_session_stream(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize the event stream incrementally, merging sessions when a delayed event bridges the gap between them."""
    require_matching_checkpoint(spark, target, progress)
    events = read_stream(spark, source, "behavior_events", files_per_batch)
    for_each_batch(
        events,
        partial(extend_sessions, target, ArrivalTracker(spark, progress)),
        progress,
        continuous,
    )
    return read_sessions(spark, target)


def stream_daily_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, session counts, mean duration and cart additions per customer and day from the stream."""
    source = table_path(data_dir, "behavior_events")
    run_dir = new_run_dir(spark, "daily-behavior")
    return run_daily_behavior(
        spark, source=source, target=f"{run_dir}/days", progress=f"{run_dir}/progress"
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions in the event stream, including those still open at the end of the input."""
    source = table_path(data_dir, "behavior_events")
    run_dir = new_run_dir(spark, "sessions")
    return run_session_stream(
        spark,
        source=source,
        target=f"{run_dir}/sessions",
        progress=f"{run_dir}/progress",
    )


def _batch_dir(target: str, batch_no: int) -> str:
    return f"{target}/batch={batch_no:010d}"


def _last_completed_batch(spark: SparkSession, target: str) -> int:
    """Return the number of the latest batch with a success marker, or -1 if there is none."""
    for dir_name in reversed(folders.list_children(spark, target)):
        if folders.has_success_marker(spark, f"{target}/{dir_name}"):
            return int(dir_name.removeprefix("batch="))
    return -1
