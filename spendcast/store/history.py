"""Views of the typed feature history: latest snapshots, point-in-time joins and validity intervals.

Rows with the same customer and event time are deduplicated by keeping the highest `write_id`. All features come from
a single row, so nulls are never forward-filled from an older snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.features import finite_features
from spendcast.operators.newest import get_latest_per_key
from spendcast.operators.skew import detect_hot_keys
from spendcast.operators.timeline import Timeline
from spendcast.schemas import FEATURES
from spendcast.session import new_run_dir
from spendcast.sources.tables import load, read_table, table_path, write_table

# Exclude tenure from change detection because it increases every day.
_TRACKED_FEATURES = tuple(name for name in FEATURES if name != "tenure")


def select_feature_rows(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, the snapshot keys and the features, omitting the write time and nulling non-finite values."""
    return snapshots.select(
        *extra_cols, "customer_id", "write_id", "event_time", *finite_features()
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each customer's latest snapshot by event time. Late-arriving older snapshots do not override it."""
    return get_latest_per_key(
        select_feature_rows(snapshots), ["customer_id"], ["event_time", "write_id"]
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the latest write per customer and event time, dropping rows superseded by a retry or rewrite."""
    return get_latest_per_key(
        select_feature_rows(snapshots), ["customer_id", "event_time"], ["write_id"]
    )


def customer_timeline(first_df: DataFrame, *other_dfs: DataFrame) -> Timeline:
    """Build a `Timeline` keyed by customer that splits the hot keys detected in the given DataFrames to limit skew."""
    customer_ids_df = first_df.select("customer_id")
    for df in other_dfs:
        customer_ids_df = customer_ids_df.union(df.select("customer_id"))
    return Timeline("customer_id", detect_hot_keys(customer_ids_df, "customer_id"))


def join_invoices_with_features(
    invoice_lines: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each invoice to the latest snapshot as of its earliest line. Snapshot columns are null if there is none."""
    valid_lines_df = invoice_lines.select(
        "customer_id", "invoice_no", "invoice_date"
    ).dropna()
    invoices_df = valid_lines_df.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_time")
    )
    timeline = customer_timeline(invoice_lines, snapshots)
    return timeline.join_as_of(
        invoices_df, "invoice_time", deduplicate_snapshots(snapshots), "event_time"
    )


def build_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive snapshots with equal tracked features into intervals (SCD Type 2).

    Each interval has the features of its first snapshot. `valid_to` is exclusive, and null for the current interval.
    """
    return customer_timeline(snapshots).in_one_shuffle(
        snapshots, _collapse_to_intervals
    )


def run_history_compaction(
    spark: SparkSession, *, snapshots: str, output: str
) -> DataFrame:
    """Compact the feature history to one row per validity interval and write it to <output>/periods."""
    return write_table(
        build_validity_intervals(read_table(spark, snapshots, "feature_snapshots")),
        f"{output}/periods",
    )


def latest_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online view of the feature history: each customer's latest snapshot."""
    return get_latest_snapshots(load(spark, data_dir, "feature_snapshots"))


def point_in_time_invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice with its customer's features as of the time of purchase."""
    return join_invoices_with_features(
        load(spark, data_dir, "invoice_lines"),
        load(spark, data_dir, "feature_snapshots"),
    )


def feature_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each customer's tracked features did not change."""
    snapshots = table_path(data_dir, "feature_snapshots")
    return run_history_compaction(
        spark, snapshots=snapshots, output=new_run_dir(spark, "periods")
    ).drop(*FEATURES)


def _collapse_to_intervals(timeline: Timeline, snapshots: DataFrame) -> DataFrame:
    """Keep each interval's first row, deriving its end and snapshot count from the next interval's first row.

    This uses less memory than a group-by aggregation.
    """
    order_by = ["event_time"]
    tracked_features = F.struct(*_TRACKED_FEATURES)
    df = timeline.with_positions(deduplicate_snapshots(snapshots), order_by)
    df = timeline.with_previous(
        df,
        order_by,
        "before",
        F.struct("event_time", tracked_features.alias("tracked")),
    )
    is_unchanged = tracked_features.eqNullSafe(F.col("before.tracked"))
    position = F.col("list_position")

    # A row with a null event time sorts first and only contributes to the count. Its interval takes its values from
    # the next row in that interval, or nulls if there is none.
    interval_starts_df = df.filter(
        ~is_unchanged | F.col("before.event_time").isNull()
    ).select(
        "customer_id",
        "event_time",
        "group_size",
        F.when(is_unchanged, position - 1).otherwise(position).alias("start"),
        *(
            F.when(F.col("event_time").isNotNull(), F.col(name)).alias(name)
            for name in ("write_id", *FEATURES)
        ),
    )
    intervals_df = timeline.with_next(
        interval_starts_df, order_by, "next", F.struct("event_time", "start")
    ).select(
        "customer_id",
        F.col("event_time").alias("valid_from"),
        F.col("next.event_time").alias("valid_to"),
        "write_id",
        (F.coalesce("next.start", F.col("group_size") + 1) - F.col("start")).alias(
            "snapshot_count"
        ),
        *FEATURES,
    )
    return intervals_df.filter(F.col("snapshot_count") > 0)
