"""Validate the online store's string records against the declared feature types to find writers that break scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.times import to_calendar_date
from spendcast.operators.reshape import summarize_features
from spendcast.schemas import FEATURES, INTEGER_FEATURES
from spendcast.sources.tables import load
from spendcast.store.records import with_decoded_features


def check_record_quality(records: DataFrame) -> DataFrame:
    """Count records with missing, duplicate, unparseable or non-integer values, by event date and feature.

    The non-integer check applies only to integer features. Only unparseable and non-integer values set `ok` to false,
    because scoring handles missing and duplicate entries.
    """
    decoded = with_decoded_features(records).withColumns(
        {
            "event_date": to_calendar_date("event_time"),
            "names": F.col("entries.feature_name"),
        }
    )
    counts = summarize_features(
        decoded,
        ["event_date"],
        FEATURES,
        record_count="count(*)",
        absent="count_if(absent[{index}])",
        repeated="count_if(size(names) - size(array_remove(names, '{name}')) > 1)",
        unreadable="count_if(features[{index}] IS NULL)",
        not_whole="count_if(features[{index}] != rint(features[{index}]))",
    )
    non_integer_count = F.when(
        F.col("feature").isin(*INTEGER_FEATURES), F.col("not_whole")
    ).otherwise(0)
    return counts.withColumn("not_whole", non_integer_count).withColumn(
        "ok", F.col("unreadable") + F.col("not_whole") == 0
    )


def validate_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, unparseable and non-integer values in the online store, by date and feature."""
    return check_record_quality(load(spark, data_dir, "feature_records"))
