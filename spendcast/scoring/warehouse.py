"""Warehouse tables for production scores: a history partitioned by run date, and the current score per customer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.newest import get_latest_per_key
from spendcast.scoring.log import (
    filter_by_run_dates,
    filter_production_scores,
    collect_run_dates,
)
from spendcast.session import new_run_dir
from spendcast.sources.exchange import read_score_log
from spendcast.sources.jdbc import connection_properties
from spendcast.sources.progress import Progress
from spendcast.sources.tables import read_output, replace_partitions, table_path
from spendcast.sources.upserts import KeyedTable

_SCORES_SCHEMA = (
    "customer_id bigint, model_version bigint, clv_prediction double, run_date date"
)


@dataclass(frozen=True)
class ScoreWarehouse:
    """Manages the score tables at <path>/history and <path>/current."""

    spark: SparkSession
    path: str

    @property
    def current(self) -> KeyedTable:
        """The table holding each customer's most recent score."""
        return KeyedTable(
            self.spark,
            f"{self.path}/current",
            _SCORES_SCHEMA,
            keys=["customer_id"],
            newest_by=["run_date"],
        )

    def history(self) -> DataFrame:
        """Read the score history, which has one row per run date and customer."""
        return read_output(self.spark, f"{self.path}/history", _SCORES_SCHEMA)

    def load(self, prediction_log: DataFrame, reload: bool = False) -> None:
        """Incrementally load new production runs from a prediction log, or all of its runs if `reload` is set.

        Scores are deduplicated per run and customer by keeping the highest score, with ties going to the higher model
        version. Runs may arrive out of order.
        """
        scores = filter_production_scores(prediction_log)
        progress = Progress(self.spark, self.path)
        loaded_dates = set(progress.finished_days())
        pending_dates = [
            run_date
            for run_date in collect_run_dates(scores)
            if reload or run_date not in loaded_dates
        ]
        if not pending_dates:
            return
        incoming = filter_by_run_dates(scores, pending_dates).drop("run_kind")
        deduplicated = get_latest_per_key(
            incoming, ["run_date", "customer_id"], ["clv_prediction", "model_version"]
        )
        replace_partitions(deduplicated, f"{self.path}/history", "run_date")
        if loaded_dates.intersection(pending_dates):
            # Rebuild from the full history: customers dropped from a reloaded run must revert to their previous score.
            self.current.replace(_get_latest_scores(self.history()))
        else:
            self.current.upsert(
                _get_latest_scores(filter_by_run_dates(self.history(), pending_dates))
            )
        progress.finish(*pending_dates)

    def flagged_history(self) -> DataFrame:
        """Return the history with an `is_current` flag marking the rows that are also in the current scores table."""
        current = self.current.read().select(
            "customer_id", F.col("run_date").alias("current_run")
        )
        is_current = (F.col("run_date") == F.col("current_run")).alias("is_current")
        joined = self.history().join(current, "customer_id")
        return joined.select(
            "run_date", "customer_id", "model_version", "clv_prediction", is_current
        )


def run_warehouse_load(
    spark: SparkSession,
    *,
    scores: str,
    warehouse: str,
    reload: bool = False,
    jdbc_url: str | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Load production scores from JSON Lines or a Parquet log into the warehouse, skipping runs already loaded.

    If `jdbc_url` is set, also overwrite that database's spendcast_current_scores table with the current scores.
    """
    target = ScoreWarehouse(spark, warehouse)
    target.load(read_score_log(spark, scores), reload)
    if jdbc_url:
        writer = target.current.read().write.options(
            truncate=True, numPartitions=max_connections
        )
        writer.jdbc(
            jdbc_url,
            "spendcast_current_scores",
            mode="overwrite",
            properties=connection_properties(),
        )
    return target.flagged_history()


def load_predictions_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all production scores into the warehouse and return them with each customer's current score flagged."""
    scores_path = table_path(data_dir, "prediction_log")
    return run_warehouse_load(
        spark, scores=scores_path, warehouse=new_run_dir(spark, "warehouse")
    )


def _get_latest_scores(history: DataFrame) -> DataFrame:
    return get_latest_per_key(history, ["customer_id"], ["run_date"])
