"""Incremental nightly refresh of the purchase features from new extracts and persisted state.

Each nightly run writes two immutable tables under <output>/state/<night>:

    totals    lifetime aggregates per customer
    recent    daily purchases that fall within the longest window, or are future-dated and not yet counted

<output>/invoices records the night each invoice was first counted, so late-arriving lines do not double-count it.
It is partitioned into blocks of adjacent invoice numbers, and each run reads and rewrites only the affected blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import PURCHASES_COMPLETE_UNTIL
from spendcast.errors import CheckFailedError
from spendcast.features.purchases import (
    WINDOW_DAYS,
    purchase_feature_columns,
    aggregate_purchase_totals,
    prepare_purchases,
)
from spendcast.functions.times import as_datetime, to_calendar_date, timestamp_literal
from spendcast.operators import skew
from spendcast.operators.reshape import union_all_by_name
from spendcast.schemas import PURCHASE_FEATURES, build_feature_ddl
from spendcast.session import checkpoint, new_run_dir
from spendcast.sources.progress import Progress
from spendcast.sources.tables import (
    read_parquet_dirs,
    read_output,
    read_table,
    table_path,
    write_table,
)
from spendcast.sources.upserts import BlockTable

# Maximum delay between midnight and the nightly extract.
EXTRACT_DELAY = timedelta(hours=1)

_INVOICE_KEYS = ["customer_id", "invoice_no"]
_STATE_SCHEMAS = {
    "totals": """
        customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, invoices bigint, cents bigint""",
    "recent": "customer_id bigint, invoice_no string, invoice_date timestamp_ntz, cents bigint",
}
_COUNTED_INVOICES_SCHEMA = "customer_id bigint, invoice_no string, night date"
# Invoice numbers that differ only in this many trailing characters map to the same block.
_SERIAL_CHARS = 5
_MAX_BLOCKS = 4096
_FEATURES_SCHEMA = f"customer_id bigint, event_time timestamp_ntz, {build_feature_ddl(PURCHASE_FEATURES)}, snapshot_date date"


@dataclass(frozen=True)
class NightlyRefresh:
    """Manages the incremental state and feature snapshots stored under `output`."""

    spark: SparkSession
    output: str

    def refresh(self, lines_df: DataFrame, night: date) -> None:
        """Advance from the last completed run to midnight at the start of `night`; a no-op if already completed."""
        progress = Progress(self.spark, self.output)
        completed_nights = progress.finished_days()
        if night in completed_nights:
            return
        if completed_nights and night < completed_nights[-1]:
            raise CheckFailedError(
                f"the state at {self.output} has reached {completed_nights[-1]} and cannot go back to {night}"
            )
        self._save_state(lines_df, night, completed_nights)
        self._save_features(night)
        progress.finish(night)

    def features(self) -> DataFrame:
        """Return the feature rows of all completed runs."""
        is_completed = F.col("snapshot_date").isin(
            Progress(self.spark, self.output).finished_days()
        )
        return (
            read_output(self.spark, f"{self.output}/features", _FEATURES_SCHEMA)
            .filter(is_completed)
            .drop("snapshot_date")
        )

    def _save_state(
        self, lines_df: DataFrame, night: date, completed_nights: list[date]
    ) -> None:
        previous_run = completed_nights[-1:]
        last_night = max(completed_nights, default=date.min)
        invoice_date = F.col("invoice_date")
        recent_df = self._read("recent", previous_run)
        incoming_df = checkpoint(
            _daily_purchases(_filter_by_extract_window(lines_df, last_night, night))
        )
        delta_df = (
            recent_df.filter(invoice_date >= timestamp_literal(last_night))
            .unionByName(incoming_df)
            .filter(invoice_date < timestamp_literal(night))
        )

        new_invoices_df = self._count_invoices(
            delta_df.select(*_INVOICE_KEYS).dropna().distinct(), night, completed_nights
        )
        self._write(
            _update_totals(
                self._read("totals", previous_run), delta_df, new_invoices_df
            ),
            "totals",
            night,
        )
        retention_cutoff = timestamp_literal(night - timedelta(max(WINDOW_DAYS)))
        self._write(
            recent_df.unionByName(incoming_df).filter(invoice_date >= retention_cutoff),
            "recent",
            night,
        )

    def _count_invoices(
        self, invoices: DataFrame, night: date, completed_nights: list[date]
    ) -> DataFrame:
        """Record and return invoices not counted by any completed run. Stored invoices are scanned, not shuffled."""
        table = BlockTable(
            self.spark, f"{self.output}/invoices", _COUNTED_INVOICES_SCHEMA
        )
        invoices = checkpoint(invoices.withColumn("block", _invoice_block_id()))
        new_invoice_dfs = [invoices.limit(0)]
        for blocks in _batch_blocks_for_broadcast(invoices):
            existing_df = table.read(blocks).filter(
                F.col("night").isin(completed_nights)
            )
            candidates_df = invoices.filter(F.col("block").isin(blocks))
            new_invoice_dfs.append(
                checkpoint(
                    skew.without_known_keys(candidates_df, existing_df, _INVOICE_KEYS)
                )
            )
            inserts_df = (
                new_invoice_dfs[-1]
                .withColumn("night", F.lit(night))
                .hint("rebalance", "block")
            )
            table.replace_blocks(
                existing_df.withColumn("block", _invoice_block_id()).unionByName(
                    inserts_df
                )
            )
        return union_all_by_name(*new_invoice_dfs)

    def _save_features(self, night: date) -> None:
        window_totals_df = aggregate_purchase_totals(
            self._read("recent", [night]), night
        )
        window_totals_df = window_totals_df.drop(
            "first_purchase", "last_purchase", "invoices", "cents"
        )
        totals_df = self._read("totals", [night]).join(
            window_totals_df, "customer_id", "left"
        )
        as_of = timestamp_literal(night)
        features_df = totals_df.select(
            "customer_id", as_of.alias("event_time"), *purchase_feature_columns(as_of)
        )
        write_table(features_df, f"{self.output}/features/snapshot_date={night}")

    def _read(self, table: str, nights: list[date]) -> DataFrame:
        return read_parquet_dirs(
            self.spark,
            [f"{self.output}/state/{night}/{table}" for night in nights],
            _STATE_SCHEMAS[table],
        )

    def _write(self, df: DataFrame, table: str, night: date) -> DataFrame:
        return write_table(df, f"{self.output}/state/{night}/{table}")


def run_refresh(
    spark: SparkSession,
    *,
    invoices: str,
    output: str,
    first_night: date,
    last_night: date,
) -> DataFrame:
    """Refresh the purchase features for each night in a date range, resuming after the last completed run."""
    lines_df = read_table(spark, invoices, "invoice_lines")
    job = NightlyRefresh(spark, output)
    for offset in range((last_night - first_night).days + 1):
        job.refresh(lines_df, first_night + timedelta(offset))
    return job.features()


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase features for three consecutive nights, the last two from state and new extracts only."""
    return run_refresh(
        spark,
        invoices=table_path(data_dir, "invoice_lines"),
        output=new_run_dir(spark, "refresh"),
        first_night=PURCHASES_COMPLETE_UNTIL,
        last_night=PURCHASES_COMPLETE_UNTIL + timedelta(2),
    )


def _invoice_block_id() -> Column:
    prefix = F.left("invoice_no", F.length("invoice_no") - _SERIAL_CHARS)
    return F.pmod(F.hash(prefix), F.lit(_MAX_BLOCKS))


def _batch_blocks_for_broadcast(invoices: DataFrame) -> Iterator[list[int]]:
    """Greedily group the invoices' block IDs into batches whose keys fit within the broadcast size limit."""
    block_sizes = (
        invoices.groupBy("block")
        .agg(F.sum(F.octet_length(F.to_json(F.struct(*_INVOICE_KEYS)))))
        .collect()
    )
    blocks, batch_bytes = [], 0
    for block, block_bytes in sorted(block_sizes):
        if blocks and batch_bytes + block_bytes > skew.MAX_BROADCAST_BYTES:
            yield blocks
            blocks, batch_bytes = [], 0
        blocks.append(block)
        batch_bytes += block_bytes
    if blocks:
        yield blocks


def _filter_by_extract_window(
    lines_df: DataFrame, last_night: date, night: date
) -> DataFrame:
    start, end = (
        timestamp_literal(as_datetime(day) + EXTRACT_DELAY)
        for day in (last_night, night)
    )
    return lines_df.filter(
        (F.col("extracted_at") > start) & (F.col("extracted_at") <= end)
    )


def _daily_purchases(lines_df: DataFrame) -> DataFrame:
    """Sum purchases per invoice and day. Features are computed as of midnight, so the time of day can be dropped."""
    day_start = (
        to_calendar_date("invoice_date").cast("timestamp_ntz").alias("invoice_date")
    )
    return (
        prepare_purchases(lines_df)
        .groupBy(*_INVOICE_KEYS, day_start)
        .agg(F.sum("cents").alias("cents"))
    )


def _update_totals(
    totals_df: DataFrame, delta_df: DataFrame, new_invoices_df: DataFrame
) -> DataFrame:
    spend_df = delta_df.selectExpr(
        "customer_id",
        "invoice_date AS first_purchase",
        "invoice_date AS last_purchase",
        "cents",
    )
    invoice_counts_df = new_invoices_df.select(
        "customer_id", F.lit(1).alias("invoices")
    )
    return (
        totals_df.unionByName(spend_df, allowMissingColumns=True)
        .unionByName(invoice_counts_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
            F.sum("cents").alias("cents"),
        )
    )
