"""Daily data quality report for ingested site events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import null_as_false, is_blank
from spendcast.functions.times import to_calendar_date, span
from spendcast.operators.reshape import unpivot_columns
from spendcast.operators.rules import Rules, failure_counts
from spendcast.session import new_run_dir
from spendcast.sources.tables import read_table, table_path, write_table

# The event types that the site sends.
EVENT_TYPES = (
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "remove_from_cart",
    "checkout",
)
# An event that takes longer than this to arrive is late.
MAX_DELAY = timedelta(hours=24)


def build_event_rules() -> Rules:
    """Return the row-level validation rules for events, each expressed as a failure condition."""
    event_time = F.col("event_timestamp")
    arrival_time = F.col("arrived_at")
    return {
        "no_customer": F.col("customer_id").isNull(),
        "no_session": is_blank("session_id"),
        "no_timestamp": event_time.isNull(),
        "future": event_time > arrival_time,
        "late": event_time < arrival_time - span(MAX_DELAY),
        "negative_duration": F.col("session_duration_seconds") < 0,
        "unknown_type": ~null_as_false(F.col("event_type").isin(*EVENT_TYPES)),
    }


def check_event_quality(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count checked and failed events per arrival date and rule.

    In addition to the rules from `build_event_rules`, 'unknown_customer' counts events from customers without a
    profile, and 'resent' counts duplicates after an event's first arrival. Both checks run on aggregates, so no
    customer or event becomes a hot key.
    """
    rules = build_event_rules()
    dated_events = events.withColumn("arrival_date", to_calendar_date("arrived_at"))
    rule_counts = dated_events.groupBy("arrival_date").agg(
        F.count("*").alias("checked"), *failure_counts(rules)
    )

    customer_counts = (
        dated_events.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "arrival_date")
        .count()
    )
    unmatched = customer_counts.join(profiles, "customer_id", "left_anti")
    unknown_counts = unmatched.groupBy("arrival_date").agg(
        F.sum("count").alias("unknown_customer")
    )

    dedup_cols = [name for name in events.columns if name != "arrived_at"]
    deduplicated = dated_events.groupBy(*dedup_cols).agg(
        F.min("arrival_date").alias("arrival_date")
    )
    unique_counts = deduplicated.groupBy("arrival_date").agg(
        F.count("*").alias("originals")
    )

    daily_counts = (
        rule_counts.join(unknown_counts, "arrival_date", "left")
        .join(unique_counts, "arrival_date", "left")
        .fillna(0)
    )
    failures = {name: F.col(name) for name in (*rules, "unknown_customer")}
    failures["resent"] = F.col("checked") - F.col("originals")
    report = daily_counts.select(
        "arrival_date", "checked", unpivot_columns("rule", "failed", failures)
    )
    return report.select(
        "arrival_date", "rule", "checked", "failed", (F.col("failed") == 0).alias("ok")
    )


def run_event_quality(
    spark: SparkSession, *, events: str, profiles: str, output: str
) -> DataFrame:
    """Write the daily quality report on site events to <output>/event_quality."""
    sources = read_table(spark, events, "behavior_events"), read_table(
        spark, profiles, "customer_profiles"
    )
    return write_table(check_event_quality(*sources), f"{output}/event_quality")


def behavior_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, invalid values, late arrivals, duplicates and unknown customers in daily site events."""
    return run_event_quality(
        spark,
        events=table_path(data_dir, "behavior_events"),
        profiles=table_path(data_dir, "customer_profiles"),
        output=new_run_dir(spark, "event-quality"),
    )
