"""Restatement of previously reported metrics caused by late-arriving and corrected invoice lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.features.incremental import EXTRACT_DELAY
from spendcast.functions.columns import null_as_false
from spendcast.functions.numbers import to_cents, from_cents
from spendcast.functions.times import as_datetime, timestamp_literal
from spendcast.operators.newest import get_latest_per_key
from spendcast.operators.reshape import unpivot_columns
from spendcast.operators.skew import detect_hot_keys
from spendcast.sources.tables import load

_REPORTING_DAY = date(2025, 2, 1)


def find_restated_customers(
    lines_df: DataFrame, as_of: date, known_at: date
) -> DataFrame:
    """Find customers whose frequency or spend before `as_of` was changed by extracts after `known_at`.

    Both the known and final views count only the latest version of each line: a version is booked on arrival and
    reversed when superseded. Bookings can therefore be aggregated by invoice map-side, and only reversals are shuffled
    again after the shuffle by line ID. `lines_df` is scanned once for bookings, once for reversals and once more for
    its IDs, so it must not change between scans.
    """
    entries_df = _bookings_and_reversals(_get_line_versions(lines_df), as_of)
    sign = F.col("sign")
    # The known view is the final view minus the late entries, whose sums are mostly 0 and so cheap to shuffle.
    signs_by_view = {
        "final": sign,
        "late": F.when(
            F.col("entered_at") > timestamp_literal(known_at), sign
        ).otherwise(0),
    }
    unpivoted_df = entries_df.select(
        "customer_id",
        "invoice_no",
        "cents",
        unpivot_columns("view", "sign", signs_by_view),
    )

    def aggregate_view(view: str) -> list[Column]:
        weight = F.when(F.col("view") == view, sign)
        return [
            F.sum(weight).alias(f"{view}_lines"),
            F.sum(weight * F.col("cents")).alias(f"{view}_cents"),
        ]

    invoices_df = unpivoted_df.groupBy("customer_id", "invoice_no").agg(
        *aggregate_view("final"), *aggregate_view("late")
    )
    has_invoice_no = F.col("invoice_no").isNotNull()
    customers_df = invoices_df.groupBy("customer_id").agg(
        F.count_if(
            has_invoice_no & (F.col("final_lines") - F.col("late_lines") > 0)
        ).alias("known_frequency"),
        F.count_if(has_invoice_no & (F.col("final_lines") > 0)).alias(
            "final_frequency"
        ),
        from_cents(F.sum("final_cents") - F.sum("late_cents")).alias("known_spend"),
        from_cents(F.sum("final_cents")).alias("final_spend"),
    )
    return customers_df.filter(
        "known_frequency != final_frequency OR known_spend != final_spend"
    )


def late_row_restatement(
    spark: SparkSession, data_dir: str, as_of: date = _REPORTING_DAY
) -> DataFrame:
    """Return customers whose frequency or spend has changed since the nightly report for `as_of`."""
    return find_restated_customers(
        load(spark, data_dir, "invoice_lines"),
        as_of,
        as_datetime(as_of) + EXTRACT_DELAY,
    )


def _get_line_versions(lines_df: DataFrame) -> DataFrame:
    """Return the extracted line versions, deduplicating hot line IDs to one row per extract to limit skew."""
    key_cols = ["line_id", "extracted_at"]
    value_cols = ["customer_id", "invoice_no", "invoice_date", "sale_price"]
    versions_df = lines_df.select(*key_cols, *value_cols).filter(
        F.col("extracted_at").isNotNull()
    )
    is_hot = null_as_false(F.col("line_id").isin(detect_hot_keys(lines_df, "line_id")))
    return versions_df.filter(~is_hot).union(
        get_latest_per_key(versions_df.filter(is_hot), key_cols, value_cols)
    )


def _bookings_and_reversals(versions_df: DataFrame, as_of: date) -> DataFrame:
    """Emit a booking (`sign` 1) for each eligible version, and a reversal (`sign` -1) when it is superseded."""
    is_eligible = F.col("customer_id").isNotNull() & (
        F.col("invoice_date") < timestamp_literal(as_of)
    )
    value_cols = {
        "customer_id": F.col("customer_id"),
        "invoice_no": F.col("invoice_no"),
        "cents": to_cents("sale_price"),
    }
    # An ineligible version still supersedes the previous one, which requires only its ID and timestamp.
    masked_cols = [
        F.when(is_eligible, value).alias(name) for name, value in value_cols.items()
    ]
    bookings_df = versions_df.filter(is_eligible).select(
        *masked_cols, F.col("extracted_at").alias("entered_at")
    )
    superseded_at = F.lead("extracted_at").over(
        Window.partitionBy("line_id").orderBy("extracted_at")
    )
    reversals_df = (
        versions_df.select("line_id", "extracted_at", *masked_cols)
        .select(*value_cols, superseded_at.alias("entered_at"))
        .dropna(subset=["customer_id", "entered_at"])
    )
    return bookings_df.withColumn("sign", F.lit(1)).union(
        reversals_df.withColumn("sign", F.lit(-1))
    )
