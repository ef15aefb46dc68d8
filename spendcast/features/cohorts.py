"""Realised lifetime value: monthly and cumulative spend by first-purchase cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.defaults import PURCHASES_COMPLETE_UNTIL
from spendcast.features.purchases import prepare_purchases
from spendcast.functions.numbers import from_cents
from spendcast.functions.times import to_calendar_date, in_time_range
from spendcast.sources.tables import load

# Earlier purchase dates are treated as invalid.
EARLIEST_PURCHASE = date(2000, 1, 1)


def compute_cohort_curves(lines_df: DataFrame, until: date) -> DataFrame:
    """Return one row per `cohort_month` and `month_no`, from 0 to the last complete month before `until`.

    Months with no purchases are included. Invoice lines are aggregated by month first, so each window partition holds
    at most one row per month for its customer or cohort.
    """
    end_date = until.replace(day=1)
    purchases_df = prepare_purchases(lines_df).filter(
        in_time_range("invoice_date", EARLIEST_PURCHASE, end_date)
    )
    month = F.trunc(to_calendar_date("invoice_date"), "month").alias("month")
    monthly_df = purchases_df.groupBy("customer_id", month).agg(
        F.sum("cents").alias("cents")
    )
    with_cohort_df = monthly_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    active_months_df = with_cohort_df.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_no"),
    ).agg(F.count("*").alias("buyers"), F.sum("cents").alias("cents"))

    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cohort_size = F.first("buyers").over(cohort_window)
    elapsed_months = F.months_between(F.lit(end_date), "cohort_month").cast("int")
    curves_df = active_months_df.select(
        "*",
        cohort_size.alias("cohort_size"),
        (from_cents(F.sum("cents").over(cohort_window)) / cohort_size).alias(
            "cumulative_value"
        ),
        (
            F.coalesce(F.lead("month_no").over(cohort_window), elapsed_months)
            - F.col("month_no")
            - 1
        ).alias("quiet_months"),
    )
    is_active_month = F.col("later") == 0
    return curves_df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "quiet_months"))
    ).select(
        "cohort_month",
        (F.col("month_no") + F.col("later")).alias("month_no"),
        "cohort_size",
        F.when(is_active_month, F.col("buyers")).otherwise(0).alias("active_customers"),
        from_cents(F.when(is_active_month, F.col("cents"))).alias("spend"),
        "cumulative_value",
    )


def cohort_value_curves(
    spark: SparkSession, data_dir: str, until: date = PURCHASES_COMPLETE_UNTIL
) -> DataFrame:
    """Compute monthly active customers and cumulative spend per customer for each first-purchase cohort."""
    return compute_cohort_curves(load(spark, data_dir, "invoice_lines"), until)
