"""Invoice counts and spend per customer over tumbling and trailing windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.features.purchases import WINDOW_DAYS, prepare_purchases
from spendcast.functions.numbers import from_cents
from spendcast.functions.times import to_calendar_date
from spendcast.operators.ledger import build_daily_ledger
from spendcast.sources.tables import load


def build_purchase_ledger(
    lines_df: DataFrame, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Apply `build_daily_ledger` to invoices and cents, returning one row per customer and `purchase_date`."""
    purchases_df = prepare_purchases(lines_df).withColumn(
        "purchase_date", to_calendar_date("invoice_date")
    )
    return build_daily_ledger(
        purchases_df, "customer_id", "purchase_date", "invoice_no", "cents", widths
    )


def compute_tumbling_spend(
    lines_df: DataFrame, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Aggregate invoices and spend per customer over tumbling windows of each width in days, aligned to 1970-01-01.

    Date arithmetic handles all widths in one pass, whereas `F.window` allows only one width per aggregation.
    """
    purchase_date = to_calendar_date("invoice_date")
    width = F.col("width_days")
    window_totals_df = (
        prepare_purchases(lines_df)
        .withColumn("width_days", F.explode(F.lit(list(widths))))
        .groupBy(
            "customer_id",
            "width_days",
            F.date_sub(purchase_date, F.pmod(F.unix_date(purchase_date), width)).alias(
                "first_day"
            ),
        )
        .agg(
            F.count_distinct("invoice_no").alias("purchase_count"),
            from_cents(F.sum("cents")).alias("total_spend"),
        )
    )
    return window_totals_df.select(
        "customer_id",
        "width_days",
        F.col("first_day").cast("timestamp_ntz").alias("window_start"),
        F.date_add("first_day", width).cast("timestamp_ntz").alias("window_end"),
        "purchase_count",
        "total_spend",
    )


def compute_trailing_spend(
    lines_df: DataFrame, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute distinct invoices and spend per customer over trailing windows ending on each purchase date, inclusive.

    The cumulative sums run over one row per day, so window partitions stay small even for the largest account.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")

    def cumulative_sum(column: str, lag_days: int = 0) -> Column:
        return F.coalesce(
            F.sum(column).over(
                customer_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            ),
            F.lit(0),
        )

    columns = []
    for width in widths:
        columns.append(
            (
                cumulative_sum(f"opened_{width}")
                - cumulative_sum(f"closed_{width}", width)
            ).alias(f"purchase_count_{width}d")
        )
        columns.append(
            from_cents(cumulative_sum("cents") - cumulative_sum("cents", width)).alias(
                f"total_spend_{width}d"
            )
        )
    ledger_df = build_purchase_ledger(lines_df, widths).withColumn(
        "day_no", F.unix_date("purchase_date")
    )
    return ledger_df.select("customer_id", "purchase_date", *columns)


def tumbling_spend_windows(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return invoice counts and spend per customer over tumbling windows (30 and 90 days by default)."""
    return compute_tumbling_spend(load(spark, data_dir, "invoice_lines"), widths)


def rolling_purchase_windows(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return trailing invoice counts and spend (30 and 90 days by default) at the end of each customer purchase day."""
    return compute_trailing_spend(load(spark, data_dir, "invoice_lines"), widths)
