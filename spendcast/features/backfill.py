"""Feature history backfill for many dates, using a single pass over purchases and a single pass over events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import LAST_MATURED_CUTOFF, PURCHASES_COMPLETE_UNTIL
from spendcast.features.customers import with_site_features
from spendcast.features.purchases import WINDOW_DAYS, purchase_feature_columns
from spendcast.features.site import SITE_WINDOW, known_events, site_features
from spendcast.features.windows import build_purchase_ledger
from spendcast.functions.times import (
    to_calendar_date,
    in_time_range,
    timestamp_literal,
    month_starts,
)
from spendcast.schemas import FEATURES
from spendcast.session import new_run_dir
from spendcast.sources.exchange import read_events, read_purchases
from spendcast.sources.progress import Progress
from spendcast.sources.tables import table_path
from spendcast.store.feature_store import FeatureStore

_KEYS = ("customer_id", "as_of")


def compute_features_for_dates(
    lines_df: DataFrame, events: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute the daily feature job's output as of the start of each of `as_of_dates`, using the current data."""
    features_df = with_site_features(
        _purchase_features(lines_df, as_of_dates),
        _site_features(events, as_of_dates),
        _KEYS,
    )
    return features_df.select(
        "customer_id",
        F.col("as_of").cast("timestamp_ntz").alias("event_time"),
        *FEATURES,
    )


def run_backfill(
    spark: SparkSession,
    *,
    invoices: str,
    events: str,
    store: str,
    first_month: date,
    last_month: date,
    rerun: bool = False,
) -> DataFrame:
    """Backfill feature store snapshots for the first day of each missing month, or of every month with `rerun`."""
    months = month_starts(first_month, last_month)
    feature_store = FeatureStore(spark, store)
    progress = Progress(spark, f"{store}/backfill")
    pending_months = (
        months if rerun else sorted(set(months).difference(progress.finished_days()))
    )
    if pending_months:
        source_dfs = read_purchases(spark, invoices), read_events(spark, events)
        feature_store.write_history(
            compute_features_for_dates(*source_dfs, pending_months)
        )
        progress.finish(*pending_months)
    return feature_store.snapshots(months).select(
        "customer_id", "event_time", *FEATURES
    )


def backfill_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one year of feature history: 13 month-start snapshots of every buyer's features."""
    return run_backfill(
        spark,
        invoices=table_path(data_dir, "invoice_lines"),
        events=table_path(data_dir, "behavior_events"),
        store=new_run_dir(spark, "backfill"),
        first_month=LAST_MATURED_CUTOFF,
        last_month=PURCHASES_COMPLETE_UNTIL,
    )


def _purchase_features(lines_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    # The ledger has at most one row per customer per day. Repartition by customer before exploding, so that the
    # exploded rows (one per later `as_of`) are aggregated without another shuffle.
    ledger_df = build_purchase_ledger(
        lines_df.filter(F.col("invoice_date") < timestamp_literal(max(as_of_dates)))
    ).repartition("customer_id")
    age_days = F.datediff("as_of", "purchase_date")
    window_aggs = []
    for window_days in WINDOW_DAYS:
        expired_invoices = F.when(
            age_days > window_days, F.col(f"closed_{window_days}")
        ).otherwise(0)
        window_aggs.append(
            F.sum(F.col(f"opened_{window_days}") - expired_invoices).alias(
                f"invoices_{window_days}d"
            )
        )
        window_aggs.append(
            F.sum(F.when(age_days <= window_days, F.col("cents"))).alias(
                f"cents_{window_days}d"
            )
        )
    totals_df = (
        ledger_df.withColumn(
            "as_of", _explode_as_of_dates(as_of_dates, "purchase_date < {day}")
        )
        .dropna(subset="as_of")
        .groupBy(*_KEYS)
        .agg(
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.sum("first_seen").alias("invoices"),
            F.sum("cents").alias("cents"),
            *window_aggs,
        )
    )
    return totals_df.select(*_KEYS, *purchase_feature_columns(F.col("as_of")))


def _site_features(events: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    in_range_df = known_events(events).filter(
        in_time_range(
            "event_timestamp", min(as_of_dates) - SITE_WINDOW, max(as_of_dates)
        )
    )
    as_of = _explode_as_of_dates(
        as_of_dates, f"datediff({{day}}, event_date) BETWEEN 1 AND {SITE_WINDOW.days}"
    )
    exploded_df = in_range_df.withColumn(
        "event_date", to_calendar_date("event_timestamp")
    ).withColumn("as_of", as_of)
    return site_features(exploded_df.dropna(subset="as_of"), _KEYS)


def _explode_as_of_dates(as_of_dates: Sequence[date], condition: str) -> Column:
    """Explode to one row per distinct date, yielding null where the SQL `condition` on {day} does not hold."""
    literals = (f"DATE '{day}'" for day in sorted(set(as_of_dates)))
    return F.explode(
        F.array(
            *(
                F.expr(f"if({condition.format(day=day)}, {day}, NULL)")
                for day in literals
            )
        )
    )
