"""Sessionization: grouping each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.times import time_bucket, span


def sessionize(
    events: DataFrame, key: str, time: str, gap: timedelta, **counts: Column
) -> DataFrame:
    """Return one row per session with `session_start`, `session_end`, `session_no` and an event count per condition."""
    return merge_partial_sessions(
        build_partial_sessions(events, key, time, gap, **counts), key, gap, list(counts)
    )


def build_partial_sessions(
    events: DataFrame, key: str, time: str, gap: timedelta, **counts: Column
) -> DataFrame:
    """Pre-aggregate events into fixed time buckets of length `gap`, which cannot contain a session boundary.

    This plain aggregate yields at most one row per key and bucket, regardless of event volume. That bound makes the
    per-key window in `merge_partial_sessions` safe for hot keys.
    """
    partial_sessions = events.groupBy(key, time_bucket(time, gap).alias("_slot")).agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    return partial_sessions.drop("_slot")


def merge_partial_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart, and sum their counts."""
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("session_start") <= max_previous_end + span(gap), 0
    ).otherwise(1)
    return (
        partial_sessions.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.sum("_opens").over(key_window))
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select(key, "session_start", "session_end", "session_no", *count_cols)
    )
