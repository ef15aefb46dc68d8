"""The eight purchase features: recency, frequency, monetary value, tenure, and 30- and 90-day counts and spend.

All invoice lines with a customer ID and a date are included, even refunds. Amounts are summed as integer cents.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import to_cents, from_cents, ratio_or_zero
from spendcast.functions.times import to_calendar_date, timestamp_literal

WINDOW_DAYS = (30, 90)


def prepare_purchases(lines_df: DataFrame) -> DataFrame:
    """Drop lines with a null customer or date, and convert the price to `cents` (0 if not finite)."""
    valid_df = lines_df.filter(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    return valid_df.select(
        "customer_id",
        "invoice_no",
        "invoice_date",
        to_cents("sale_price").alias("cents"),
    )


def aggregate_purchase_totals(purchases_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate `prepare_purchases` rows before `as_of` into the per-customer inputs of `purchase_feature_columns`.

    Lines are pre-aggregated by invoice. This avoids three distinct aggregates, which would make Spark shuffle every
    line four times, and reduces skew by spreading a very large account across one key per invoice.
    """
    window_starts = {
        days: timestamp_literal(as_of - timedelta(days)) for days in WINDOW_DAYS
    }
    invoice_date = F.col("invoice_date")
    invoices_df = (
        purchases_df.filter(invoice_date < timestamp_literal(as_of))
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min(invoice_date).alias("first_purchase"),
            F.max(invoice_date).alias("last_purchase"),
            F.sum("cents").alias("cents"),
            *(
                F.sum(F.when(invoice_date >= start, F.col("cents"))).alias(
                    f"cents_{days}d"
                )
                for days, start in window_starts.items()
            ),
        )
    )
    return invoices_df.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice_no").alias("invoices"),
        F.sum("cents").alias("cents"),
        *(
            F.count(F.when(F.col("last_purchase") >= start, F.col("invoice_no"))).alias(
                f"invoices_{days}d"
            )
            for days, start in window_starts.items()
        ),
        *(F.sum(f"cents_{days}d").alias(f"cents_{days}d") for days in WINDOW_DAYS),
    )


def lifetime_feature_columns() -> list[Column]:
    """Derive `recency`, `frequency` and `monetary` from `first_purchase`, `last_purchase`, `invoices` and `cents`.

    As in lifetime value models, recency is the days from first to last purchase, not the days since the last one.
    """
    return [
        F.datediff(
            to_calendar_date("last_purchase"), to_calendar_date("first_purchase")
        )
        .cast("bigint")
        .alias("recency"),
        F.col("invoices").alias("frequency"),
        ratio_or_zero(from_cents("cents"), "invoices").alias("monetary"),
    ]


def purchase_feature_columns(as_of: Column) -> list[Column]:
    """Derive the eight features from the lifetime totals and each window's `invoices_<n>d` and `cents_<n>d`."""
    columns = [
        *lifetime_feature_columns(),
        F.datediff(to_calendar_date(as_of), to_calendar_date("first_purchase"))
        .cast("bigint")
        .alias("tenure"),
    ]
    for days in WINDOW_DAYS:
        columns.append(
            F.coalesce(f"invoices_{days}d", F.lit(0)).alias(f"purchase_count_{days}d")
        )
        columns.append(from_cents(f"cents_{days}d").alias(f"total_spend_{days}d"))
    return columns


def compute_purchase_features(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row of purchase features for each customer with an invoice line dated before `as_of`."""
    return aggregate_purchase_totals(prepare_purchases(lines_df), as_of).select(
        "customer_id", *purchase_feature_columns(timestamp_literal(as_of))
    )
