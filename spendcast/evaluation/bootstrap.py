"""Confidence intervals for the release gate metrics, so that sampling noise does not decide a release.

Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which needs no coordination between
tasks. Resamples are never materialized, only aggregated per resample and narrow prediction bin, so the shuffle size
does not grow with the row count.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.evaluation.holdout import labelled_rows
from spendcast.functions.draws import SEED, uniform, uniform_to_poisson
from spendcast.model.ensemble import ValueModel
from spendcast.model.registry import PRODUCTION, STAGING, Registry
from spendcast.operators.metrics import (
    gini,
    compute_prediction_metrics,
    squared_error,
    with_bin_ranks,
)
from spendcast.operators.ranking import compute_quantile_edges
from spendcast.operators.reshape import unpivot_columns
from spendcast.schemas import TARGET
from spendcast.session import checkpoint, get_shuffle_partitions

RESAMPLES = 400
CONFIDENCE = 0.95

_BANDS = 128
# Resample id reserved for the original sample, in which every row has weight 1.
_ORIGINAL_SAMPLE_ID = 0


def metric_intervals(
    df: DataFrame,
    champion: ValueModel,
    challenger: ValueModel,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return estimates and intervals for the champion's 'rmse' and 'gini' and the challenger's 'rmse_difference'."""
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "row_id")
    scored_df = checkpoint(
        repartitioned_df.select(
            "row_id",
            TARGET,
            champion.predict().alias("champion"),
            challenger.predict().alias("challenger"),
        )
    )
    exact_gini = (
        compute_prediction_metrics(scored_df, [], TARGET, "champion").first().gini
    )

    is_original = F.col("resample") == _ORIGINAL_SAMPLE_ID
    tail_prob = (1 - CONFIDENCE) / 2
    summary_df = (
        _compute_resampled_metrics(_add_prediction_bands(scored_df), resamples, seed)
        .groupBy("metric")
        .agg(
            F.max(F.when(is_original, F.col("value"))).alias("original"),
            F.percentile(
                F.when(~is_original, F.col("value")), [tail_prob, 1 - tail_prob]
            ).alias("bounds"),
        )
    )
    # Binning ignores within-bin order, which biases Gini almost equally in every resample; shift the bounds to correct.
    estimate = F.when(F.col("metric") == "gini", exact_gini).otherwise(
        F.col("original")
    )
    lower, upper = (F.col("bounds")[i] + (estimate - F.col("original")) for i in (0, 1))
    return summary_df.select(
        "metric",
        estimate.alias("estimate"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES
) -> DataFrame:
    """Compute 95% intervals for the production model's RMSE and Gini and the staging model's RMSE difference."""
    registry = Registry.of_tables(spark, data_dir)
    models = registry.in_stage(PRODUCTION), registry.in_stage(STAGING)
    return metric_intervals(labelled_rows(spark, data_dir), *models, resamples)


def _add_prediction_bands(scored_df: DataFrame) -> DataFrame:
    """Add `band`, the ascending quantile bin of the champion's prediction. Exact quantiles keep it deterministic."""
    edges = sorted(
        set(compute_quantile_edges(scored_df, [], "champion", _BANDS).first().edges)
    ) or [0.0]
    splits = [float("-inf"), *edges, float("inf")]
    return Bucketizer(splits=splits, inputCol="champion", outputCol="band").transform(
        scored_df
    )


def _compute_resampled_metrics(
    binned_df: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Return one row per `resample` and `metric`, with its `value`."""
    exploded_df = binned_df.withColumn(
        "resample", F.explode(F.sequence(F.lit(_ORIGINAL_SAMPLE_ID), F.lit(resamples)))
    )
    draws_df = exploded_df.withColumn(
        "draw", uniform("bootstrap", seed, "row_id", "resample")
    )
    weight = F.when(F.col("resample") == _ORIGINAL_SAMPLE_ID, 1).otherwise(
        uniform_to_poisson(F.col("draw"))
    )
    weighted_df = draws_df.withColumn("weight", weight)
    terms = {
        "row_count": F.lit(1),
        "actual": F.col(TARGET),
        "magnitude": F.abs(TARGET),
        "champion_error": squared_error(TARGET, "champion"),
        "challenger_error": squared_error(TARGET, "challenger"),
    }
    bin_totals_df = weighted_df.groupBy("resample", "band").agg(
        *(F.sum(F.col("weight") * term).alias(name) for name, term in terms.items())
    )

    def weighted_rmse(model_name: str) -> Column:
        return F.sqrt(F.sum(f"{model_name}_error") / F.sum("row_count"))

    metrics = {
        "rmse": weighted_rmse("champion"),
        "gini": gini(),
        "rmse_difference": weighted_rmse("challenger") - weighted_rmse("champion"),
    }
    ranked_df = with_bin_ranks(
        bin_totals_df.filter(F.col("row_count") > 0), ["resample"], F.desc("band")
    )
    wide_df = ranked_df.groupBy("resample").agg(
        *(column.alias(name) for name, column in metrics.items())
    )
    return wide_df.select(
        "resample",
        unpivot_columns("metric", "value", {name: F.col(name) for name in metrics}),
    )
