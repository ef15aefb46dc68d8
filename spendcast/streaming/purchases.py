"""Lifetime recency, frequency and monetary value (RFM) per customer, updated from a stream of invoice extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.features.purchases import lifetime_feature_columns, prepare_purchases
from spendcast.functions.numbers import from_cents
from spendcast.operators.reshape import union_all_by_name
from spendcast.session import new_run_dir
from spendcast.sources.tables import table_path
from spendcast.sources.upserts import KeyedTable
from spendcast.streaming.distinct import deduplicate_stream
from spendcast.streaming.runner import for_each_batch, read_stream

_CUSTOMERS_SCHEMA = """
    customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, recency bigint, frequency bigint,
    total_spend double, monetary double"""


def aggregate_running_rfm(invoice_lines_df: DataFrame) -> DataFrame:
    """Aggregate a stream of invoice lines into RFM metrics per customer, excluding lines dated after their extraction.

    Lines can arrive arbitrarily late, so invoice state is never evicted. Each invoice is stored as its own small state
    row, distributed across all partitions, rather than in a per-customer set.
    """
    purchases_df = prepare_purchases(
        invoice_lines_df.filter(F.col("invoice_date") <= F.col("extracted_at"))
    )
    distinct_invoices_df = deduplicate_stream(
        purchases_df.select("customer_id", "invoice_no").dropna()
    )
    totals_df = (
        union_all_by_name(purchases_df.drop("invoice_no"), distinct_invoices_df)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.count("invoice_no").alias("invoices"),
            F.sum("cents").alias("cents"),
        )
    )
    total_spend = from_cents("cents").alias("total_spend")
    return totals_df.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        total_spend,
        *lifetime_feature_columns(),
    )


def run_rfm_stream(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    progress: str,
    continuous: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of lifetime purchase metrics, upserting the customers updated in each batch."""
    table = KeyedTable(spark, target, _CUSTOMERS_SCHEMA, keys=["customer_id"])
    invoice_lines_df = read_stream(spark, source, "invoice_lines", files_per_batch)
    rfm_df = aggregate_running_rfm(invoice_lines_df)
    for_each_batch(
        rfm_df, lambda updates_df, _: table.upsert(updates_df), progress, continuous
    )
    return table.read()


def stream_running_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice extracts and return each customer's lifetime recency, frequency and spend."""
    source = table_path(data_dir, "invoice_lines")
    run_dir = new_run_dir(spark, "rfm")
    return run_rfm_stream(
        spark,
        source=source,
        target=f"{run_dir}/customers",
        progress=f"{run_dir}/progress",
    )
