"""Feature drift between stored runs, and training-serving skew."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.evaluation.holdout import labelled_rows
from spendcast.functions.columns import array_literal, with_optimizer_barrier
from spendcast.functions.features import feature_names_array, finite_features
from spendcast.functions.times import to_calendar_date, in_time_range
from spendcast.model.scaler import compute_feature_statistics
from spendcast.operators.reshape import summarize_features
from spendcast.operators.stability import (
    alert_level,
    bin_counts,
    decile_edges,
    stability_index,
)
from spendcast.schemas import FEATURES
from spendcast.session import checkpoint, new_run_dir
from spendcast.sources.exchange import read_report, write_report
from spendcast.sources.tables import (
    load,
    read_table,
    create_small_df,
    table_path,
    write_table,
)
from spendcast.store.history import deduplicate_snapshots
from spendcast.store.records import get_current_features

PROFILE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000
_BASELINE_SCHEMA = "edges array<array<double>>, counts array<array<bigint>>"


@dataclass(frozen=True)
class FeatureBaseline:
    """Baseline histograms: the bin `edges` and `counts` of each feature, in `FEATURES` order."""

    edges: list[list[float]]
    counts: list[list[int]]

    @classmethod
    def fit(cls, baseline_df: DataFrame) -> "FeatureBaseline":
        """Fit the histograms on the baseline feature rows. The input is scanned twice."""
        unpivoted_df = _unpivot_features(baseline_df)
        edges = _order_by_feature(decile_edges(unpivoted_df, ["feature_no"], "value"))
        counts_df = bin_counts(
            unpivoted_df.withColumn("edges", _lookup_by_feature(edges, "double")),
            ["feature_no"],
            "value",
        )
        return cls(edges, _order_by_feature(counts_df.drop("row_count")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureBaseline":
        """Load a baseline written by `save`."""
        return cls(*read_report(spark, path, _BASELINE_SCHEMA).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the baseline as one JSON document."""
        write_report(create_small_df(spark, [asdict(self)], _BASELINE_SCHEMA), path)

    def daily_counts(self, snapshots: DataFrame) -> DataFrame:
        """Count the rows in each bin per `event_date` and `feature_no`. Also supports streaming DataFrames."""
        unpivoted_df = _unpivot_features(
            snapshots.withColumn(
                "event_date", with_optimizer_barrier(to_calendar_date("event_time"))
            ),
            "event_date",
        )
        with_edges_df = unpivoted_df.withColumn(
            "edges", _lookup_by_feature(self.edges, "double")
        )
        return bin_counts(with_edges_df, ["event_date", "feature_no"], "value")

    def alerts(self, daily_counts_df: DataFrame) -> DataFrame:
        """Compute the population stability index (PSI) and alert level per day and feature."""
        drift_df = daily_counts_df.select(
            "event_date",
            feature_names_array()[F.col("feature_no")].alias("feature"),
            "row_count",
            stability_index("counts", _lookup_by_feature(self.counts, "bigint")).alias(
                "psi"
            ),
        )
        return drift_df.withColumn("alert", alert_level("psi"))


def compute_snapshot_drift(snapshots: DataFrame) -> DataFrame:
    """Compute each feature's daily drift, using the earliest day of the history as the baseline."""
    first_day = (snapshots.agg(F.min("event_time")).first()[0] or datetime.min).date()
    is_baseline = in_time_range("event_time", first_day, first_day + timedelta(days=1))
    baseline = FeatureBaseline.fit(
        checkpoint(deduplicate_snapshots(snapshots.filter(is_baseline)))
    )
    return baseline.alerts(
        baseline.daily_counts(deduplicate_snapshots(snapshots.filter(~is_baseline)))
    )


def compute_serving_skew(training_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compare each feature's serving values with its training values.

    `shift` is the difference in means, in training standard deviations. `defaulted` counts missing values that
    defaulted to 0, and `out_of_range` counts values outside the training range.
    """
    stats_df = compute_feature_statistics(training_df)
    training_stats = sorted(
        (row.asDict() for row in stats_df.collect()),
        key=lambda row: FEATURES.index(row["feature"]),
    )
    bounds = {
        bound: array_literal([stats[bound] for stats in training_stats], "double")
        for bound in ("least", "greatest")
    }
    serving_stats_df = summarize_features(
        get_current_features(records_df).filter("readable").withColumns(bounds),
        [],
        FEATURES,
        serving_count="count(*)",
        serving_mean="avg(features[{index}])",
        defaulted="count_if(absent[{index}])",
        out_of_range="count_if(features[{index}] < least[{index}] OR features[{index}] > greatest[{index}])",
    )
    training_stats_df = create_small_df(
        training_df.sparkSession, training_stats, stats_df.schema
    )
    return serving_stats_df.join(training_stats_df, "feature").select(
        "feature",
        F.col("value_count").alias("training_count"),
        "serving_count",
        F.col("mean").alias("training_mean"),
        "serving_mean",
        ((F.col("serving_mean") - F.col("mean")) / F.col("scale")).alias("shift"),
        "defaulted",
        "out_of_range",
    )


def compute_feature_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PROFILE_PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of each feature's finite values, using mergeable sketches to avoid a sort."""
    probabilities_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    summary_df = summarize_features(
        snapshots.select(
            to_calendar_date("event_time").alias("event_date"), *finite_features()
        ),
        ["event_date"],
        FEATURES,
        value_count="count({name})",
        quantiles=f"percentile_approx(double({{name}}), array({probabilities_sql}), {_QUANTILE_ACCURACY})",
    )
    quantiles_df = summary_df.select(
        "*", F.posexplode("quantiles").alias("index", "quantile_value")
    )
    percentile = array_literal(percentiles, "int")[F.col("index")].alias("percentile")
    return quantiles_df.select(
        "event_date", "feature", percentile, "value_count", "quantile_value"
    )


def run_feature_drift(spark: SparkSession, *, snapshots: str, output: str) -> DataFrame:
    """Compute drift of the stored feature history against its earliest day and write it to <output>/feature_drift."""
    return write_table(
        compute_snapshot_drift(read_table(spark, snapshots, "feature_snapshots")),
        f"{output}/feature_drift",
    )


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI and alert level of each feature in each stored run, against the earliest run."""
    snapshots_path = table_path(data_dir, "feature_snapshots")
    return run_feature_drift(
        spark, snapshots=snapshots_path, output=new_run_dir(spark, "feature-drift")
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features used for training with those served at scoring time."""
    return compute_serving_skew(
        labelled_rows(spark, data_dir), load(spark, data_dir, "feature_records")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's quantiles in each stored run, as input to drift bins and range checks."""
    return compute_feature_quantiles(load(spark, data_dir, "feature_snapshots"))


def _unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.select(
        *id_cols, F.posexplode(F.array(*finite_features())).alias("feature_no", "value")
    )


def _order_by_feature(arrays_df: DataFrame) -> list[list]:
    arrays_by_feature = dict(arrays_df.collect())
    return [
        arrays_by_feature.get(feature_no, []) for feature_no in range(len(FEATURES))
    ]


def _lookup_by_feature(arrays: list[list], element_type: str) -> Column:
    return array_literal(arrays, f"array<{element_type}>")[F.col("feature_no")]
