"""Rolling counts of active customers and sessions, estimated from daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.features.purchases import WINDOW_DAYS
from spendcast.functions.times import to_calendar_date
from spendcast.session import get_shuffle_partitions
from spendcast.sources.tables import load

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is nearly exact at low cardinality.
_SKETCH_BITS = 14
# Days per block. A sketch is shuffled once per block it contributes to, rather than once per window.
_BLOCK_DAYS = 16


def compute_rolling_activity(
    events_df: DataFrame, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Count events (exact) and distinct customers and sessions (approximate) per active day and window width.

    Events are scanned once. Windows are then merged from daily sketches, at a cost that depends only on the date range.
    """
    daily_sketches_df = (
        events_df.filter(F.col("event_timestamp").isNotNull())
        .groupBy(to_calendar_date("event_timestamp").alias("day"))
        .agg(
            F.count("*").alias("events"),
            _hll_sketch("customer_id"),
            _hll_sketch("session_id"),
        )
    )
    first_block, last_block = (
        _day_block_id(F.date_add("day", offset)) for offset in (0, max(widths) - 1)
    )
    exploded_df = (
        daily_sketches_df.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        .repartition(get_shuffle_partitions(events_df.sparkSession), "block")
        .withColumn("width_days", F.explode(F.lit(list(widths))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("width_days") - 1)))
        .withColumn("event_date", F.date_add("day", "age"))
        .filter(_day_block_id(F.col("event_date")) == F.col("block"))
    )
    rolling_df = exploded_df.groupBy("block", "event_date", "width_days").agg(
        F.min("age").alias("idle_days"),
        F.sum("events").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_id")).alias("active_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("session_id")).alias("session_count"),
    )
    return rolling_df.filter(F.col("idle_days") == 0).drop("block", "idle_days")


def approx_trailing_activity(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute daily trailing 30-day and 90-day counts of events, active customers and sessions."""
    return compute_rolling_activity(load(spark, data_dir, "behavior_events"), widths)


def _day_block_id(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _BLOCK_DAYS)


def _hll_sketch(col_name: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first, because the sketch would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
    ).alias(col_name)
