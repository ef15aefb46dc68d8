"""Encoding and decoding of online store records, which are lists of feature names and string values.

Names must match exactly, and the last entry is used if a name is repeated. A missing feature defaults to 0. A value
that is not a finite decimal number decodes to null and marks the record as unreadable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import with_optimizer_barrier, quoted
from spendcast.functions.features import feature_columns, finite_features
from spendcast.functions.numbers import parse_decimal
from spendcast.operators.newest import get_latest_per_key
from spendcast.schemas import FEATURES
from spendcast.session import new_run_dir
from spendcast.sources.tables import load, read_table, table_path, write_table
from spendcast.store.history import get_latest_snapshots

# A customer's current record is the last one when sorted by these columns.
RECORD_ORDER = ("event_time", "put_id")


def with_entry_texts(
    records_df: DataFrame, feature_names: Sequence[str], if_absent: str = "NULL"
) -> DataFrame:
    """Add `<name>_text`, the raw string value of the last matching entry, and a `<name>_absent` flag per feature.

    Uses one expression per feature because higher-order functions over the entries are several times slower.
    """
    reversed_names_df = records_df.withColumn(
        "_names", F.reverse("entries.feature_name")
    )
    reverse_position_exprs = [
        f"int(array_position(_names, '{name}')) AS _{index}"
        for index, name in enumerate(feature_names)
    ]
    output_exprs = []
    for index, name in enumerate(feature_names):
        output_exprs.append(
            f"if(_{index} = 0, {if_absent}, element_at(entries, -_{index}).value_as_string) AS `{name}_text`"
        )
        output_exprs.append(f"_{index} = 0 AS `{name}_absent`")
    return reversed_names_df.selectExpr(
        *records_df.columns, *reverse_position_exprs
    ).selectExpr(*records_df.columns, *output_exprs)


def with_decoded_features(
    records_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a `readable` flag and two arrays in `feature_names` order: numeric `features` and `absent` flags."""
    raw_values_df = with_entry_texts(records_df, feature_names, if_absent="'0'")
    decoded_df = raw_values_df.withColumns(
        {name: parse_decimal(f"{name}_text") for name in feature_names}
    ).select(
        *records_df.columns,
        with_optimizer_barrier(F.array(*finite_features(feature_names))).alias(
            "features"
        ),
        F.array(*(quoted(f"{name}_absent") for name in feature_names)).alias("absent"),
    )
    readable_expr = " AND ".join(
        f"features[{index}] IS NOT NULL" for index in range(len(feature_names))
    )
    return decoded_df.withColumn("readable", F.expr(readable_expr))


def get_current_features(
    records_df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each customer's latest record, decoded. An unreadable record does not fall back to an older one.

    Records are decoded before the shuffle because the numeric values are several times smaller than the strings.
    """
    decoded_df = with_decoded_features(records_df, feature_names)
    projected_df = decoded_df.select(
        "customer_id", *RECORD_ORDER, "features", "absent", "readable"
    )
    return get_latest_per_key(projected_df, ["customer_id"], RECORD_ORDER)


def build_record_entries(feature_names: Sequence[str]) -> Column:
    """Build a record's `entries` array from the given columns, omitting null values."""
    string_cols = {name: F.col(quoted(name)).cast("string") for name in feature_names}
    return _build_entry_array(string_cols, "feature_name", "value_as_string")


def encode_records(df: DataFrame) -> DataFrame:
    """Encode each typed row as a `Record`. Null features are omitted, and numbers round-trip exactly."""
    string_cols = {
        "CustomerID": F.col("customer_id").cast("string"),
        "EventTime": F.concat(
            F.translate(F.col("event_time").cast("string"), " ", "T"), F.lit("Z")
        ),
        **{name: F.col(name).cast("string") for name in FEATURES},
    }
    return df.select(
        _build_entry_array(string_cols, "FeatureName", "ValueAsString").alias("Record")
    )


def run_record_export(spark: SparkSession, *, snapshots: str, output: str) -> DataFrame:
    """Export each customer's latest features to <output>/records as string-encoded records for the online store."""
    latest_df = get_latest_snapshots(read_table(spark, snapshots, "feature_snapshots"))
    return write_table(encode_records(latest_df), f"{output}/records")


def export_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest features as records, and return each exported string value with its parsed numeric value."""
    snapshots = table_path(data_dir, "feature_snapshots")
    exported_df = run_record_export(
        spark, snapshots=snapshots, output=new_run_dir(spark, "records")
    )
    entry_map = F.map_from_entries("Record")
    keyed_df = exported_df.withColumn(
        "customer_id", with_optimizer_barrier(entry_map["CustomerID"].cast("bigint"))
    )
    keyed_df = keyed_df.withColumn(
        "event_time",
        with_optimizer_barrier(entry_map["EventTime"].cast("timestamp_ntz")),
    )
    entries_df = keyed_df.select("customer_id", "event_time", F.inline("Record"))
    return entries_df.filter(F.col("FeatureName").isin(*FEATURES)).select(
        "customer_id",
        F.col("FeatureName").alias("feature_name"),
        "event_time",
        F.col("ValueAsString").alias("value_as_string"),
        F.col("ValueAsString").try_cast("double").alias("parsed_value"),
    )


def decode_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record into a typed row, applying the same defaults as scoring."""
    return with_decoded_features(load(spark, data_dir, "feature_records")).select(
        "put_id",
        "customer_id",
        "event_time",
        *feature_columns(),
        F.size(F.array_remove("absent", False)).alias("absent_count"),
        "readable",
    )


def _build_entry_array(
    string_cols: dict[str, Column], name_field: str, value_field: str
) -> Column:
    entries = (
        F.struct(F.lit(name).alias(name_field), value.alias(value_field))
        for name, value in string_cols.items()
    )
    return F.filter(F.array(*entries), lambda entry: entry[value_field].isNotNull())
