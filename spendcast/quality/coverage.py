"""Customer coverage across sources, and freshness of stored features.

Sources are unioned and aggregated by customer instead of joined, which needs only one shuffle of partial aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import SCORING_DATE
from spendcast.functions.times import to_calendar_date, timestamp_literal
from spendcast.operators.reshape import union_all_by_name
from spendcast.scoring.requests import valid_requests
from spendcast.sources.tables import load


def compute_source_coverage(
    profiles: DataFrame,
    invoice_lines: DataFrame,
    events: DataFrame,
    records: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Count customers, invoice lines and events for each combination of sources in which a customer appears."""
    sources = {
        "has_profile": profiles,
        "has_invoices": invoice_lines,
        "has_events": events,
        "has_record": records,
        "is_requested": valid_requests(requests),
    }
    indexed_flags = list(enumerate(sources))
    combined = union_all_by_name(
        *(
            sources[flag].selectExpr("customer_id", f"{i} AS source")
            for i, flag in indexed_flags
        )
    )
    by_customer = combined.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    )
    row_counts = by_customer.agg(
        *(
            F.count_if(F.col("source") == i).alias(f"{flag}_rows")
            for i, flag in indexed_flags
        )
    )
    return row_counts.groupBy(
        *((F.col(f"{flag}_rows") > 0).alias(flag) for flag in sources)
    ).agg(
        F.count("*").alias("customer_count"),
        F.sum("has_invoices_rows").alias("invoice_line_count"),
        F.sum("has_events_rows").alias("event_count"),
    )


def compute_feature_freshness(
    requests: DataFrame,
    records: DataFrame,
    invoice_lines: DataFrame,
    scoring_time: date,
) -> DataFrame:
    """Count requested customers by the age in days of their latest feature record, and how many have purchased since.

    Customers without a record have a null age, and any of their purchases counts toward `bought_since`.
    """
    combined = union_all_by_name(
        valid_requests(requests).select("customer_id", F.lit(True).alias("requested")),
        records.select("customer_id", "event_time"),
        invoice_lines.filter(
            F.col("invoice_date") < timestamp_literal(scoring_time)
        ).select("customer_id", "invoice_date"),
    )
    customers = combined.groupBy("customer_id").agg(
        F.bool_or("requested").alias("requested"),
        F.max("event_time").alias("feature_time"),
        F.max("invoice_date").alias("last_purchase"),
    )
    age_days = F.datediff(
        to_calendar_date(timestamp_literal(scoring_time)),
        to_calendar_date("feature_time"),
    )
    bought_since = F.col("last_purchase") >= F.coalesce("feature_time", "last_purchase")
    return (
        customers.filter("requested")
        .groupBy(age_days.alias("age_days"))
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(bought_since).alias("bought_since"),
        )
    )


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer coverage across profiles, purchases, events, features and score requests to expose join gaps."""
    tables = (
        "customer_profiles",
        "invoice_lines",
        "behavior_events",
        "feature_records",
        "score_requests",
    )
    return compute_source_coverage(*(load(spark, data_dir, table) for table in tables))


def feature_freshness_audit(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Report the age of active customers' stored features before scoring, and how many have purchased since."""
    tables = ("score_requests", "feature_records", "invoice_lines")
    return compute_feature_freshness(
        *(load(spark, data_dir, table) for table in tables), scoring_date
    )
