"""Offline/online feature store parity checks. Models are trained on the offline store but served from the online one."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.features import feature_array
from spendcast.functions.times import to_calendar_date
from spendcast.operators.newest import get_latest_per_key
from spendcast.operators.reshape import summarize_features
from spendcast.schemas import FEATURES
from spendcast.sources.tables import load
from spendcast.store.history import deduplicate_snapshots
from spendcast.store.records import with_decoded_features

# Values stored as strings may be rounded, so differences up to this tolerance are treated as equal.
TOLERANCE = 0.005


def check_store_parity(
    snapshots: DataFrame, records: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare the latest offline and online writes for each customer and event time, by event date and feature.

    Among the `paired` writes, `one_sided` counts those with a valid value in only one store, and `different` counts
    those whose values differ by more than `tolerance`.
    """
    keys = ["customer_id", "event_time"]
    offline = deduplicate_snapshots(snapshots).select(
        *keys, feature_array().alias("stored")
    )
    decoded = with_decoded_features(records).select(
        *keys, "put_id", "features", "absent"
    )
    online = get_latest_per_key(decoded, keys, ["put_id"])
    joined = offline.join(online, keys, "full").withColumn(
        "event_date", to_calendar_date("event_time")
    )

    offline_value = "stored[{index}]"
    online_value = "if(absent[{index}], NULL, features[{index}])"
    is_paired = "stored IS NOT NULL AND features IS NOT NULL"
    return summarize_features(
        joined,
        ["event_date"],
        FEATURES,
        paired=f"count_if({is_paired})",
        offline_only="count_if(features IS NULL)",
        online_only="count_if(stored IS NULL)",
        one_sided=f"count_if({is_paired} AND isnull({offline_value}) != isnull({online_value}))",
        different=f"count_if(abs({offline_value} - {online_value}) > {tolerance})",
        largest_difference=f"max(abs({offline_value} - {online_value}))",
    )


def feature_store_parity(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report writes missing from the offline or online store, and value mismatches between the two."""
    return check_store_parity(
        load(spark, data_dir, "feature_snapshots"),
        load(spark, data_dir, "feature_records"),
        tolerance,
    )
