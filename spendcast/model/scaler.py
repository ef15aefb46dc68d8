"""Standard scaling: (x - mean) / population standard deviation, preserving missing values.

Spark ML's StandardScaler divides by the sample standard deviation, maps a constant feature to 0 regardless of its new
value, and cannot skip missing values, so the parameters are fitted with a plain aggregation instead.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.features import get_feature_names, finite_features
from spendcast.functions.numbers import finite_or_null
from spendcast.operators.reshape import summarize_features
from spendcast.schemas import FEATURES

STATISTICS_SCHEMA = "feature string, value_count bigint, missing_count bigint, mean double, std double, scale double"


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters. A feature with no finite values has a null mean and always scales to missing."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit a scaler on the finite values of `df` in a single pass."""
        return cls.from_entries(compute_feature_statistics(df, features).collect())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by `fit_and_save_scaler`."""
        return cls.from_entries(read_statistics(spark, path).collect())

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping]) -> "Scaler":
        """Build a scaler from unordered (feature, mean, scale) entries, with `FEATURES` first in canonical order."""
        positions = {name: index for index, name in enumerate(FEATURES)}
        sorted_entries = sorted(
            entries,
            key=lambda entry: (
                positions.get(entry["feature"], len(positions)),
                entry["feature"],
            ),
        )
        return cls(
            *(
                tuple(entry[field] for entry in sorted_entries)
                for field in ("feature", "mean", "scale")
            )
        )

    def entries(self) -> list[dict]:
        """Serialize the scaler for the registry. A null mean is stored as 0, since no tree splits on that feature."""
        return [
            {"feature": feature, "mean": mean or 0.0, "scale": scale}
            for feature, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]

    def scaled_columns(self) -> list[Column]:
        """Return one scaled column per feature, keeping its name. Null and non-finite values become null."""
        return [
            ((finite_or_null(feature) - F.lit(mean).cast("double")) / scale).alias(
                feature
            )
            for feature, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per feature with the `STATISTICS_SCHEMA` columns and its `least` and `greatest` finite values."""
    summary_df = summarize_features(
        df.select(*finite_features(features)),
        [],
        features,
        row_count="count(*)",
        value_count="count(`{name}`)",
        mean="avg(`{name}`)",
        std="stddev_pop(`{name}`)",
        least="double(min(`{name}`))",
        greatest="double(max(`{name}`))",
    )
    is_constant = F.col("least") == F.col("greatest")
    std = F.when(is_constant, 0.0).otherwise(F.col("std"))
    return summary_df.select(
        "feature",
        "value_count",
        (F.col("row_count") - F.col("value_count")).alias("missing_count"),
        F.when(is_constant, F.col("least")).otherwise(F.col("mean")).alias("mean"),
        std.alias("std"),
        F.when(std > 0, std).otherwise(1.0).alias("scale"),
        "least",
        "greatest",
    )


def fit_and_save_scaler(training_df: DataFrame, path: str) -> None:
    """Fit a scaler on all features of the training data and write it as one JSON line per feature."""
    stats_df = compute_feature_statistics(
        training_df, get_feature_names(training_df)
    ).drop("least", "greatest")
    stats_df.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved scaler's statistics as a DataFrame."""
    return spark.read.json(path, STATISTICS_SCHEMA, mode="FAILFAST")
