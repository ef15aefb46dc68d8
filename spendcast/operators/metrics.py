"""Error, ranking and fairness metrics for predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    null_as_false,
)
from spendcast.operators.ranking import average_rank, aggregate_by_score
from spendcast.operators.skew import broadcast_if_small
from spendcast.session import checkpoint

# A sum this small relative to the magnitude of its terms is floating-point rounding error and is treated as zero.
_CANCELLATION_TOLERANCE = 1e-14
_GINI_BINS = 2**9


def squared_error(actual: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the per-row squared error."""
    residual = as_column(actual) - as_column(prediction)
    return residual * residual


def rmse(actual: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(squared_error(actual, prediction)))


def impact_ratio(group_mean: ColumnOrName) -> Column:
    """Return an aggregate expression for min / max of the group mean predictions, null unless the max is positive."""
    return F.when(F.max(group_mean) > 0, F.min(group_mean) / F.max(group_mean))


def gini() -> Column:
    """Return an aggregate expression for the Gini coefficient of actual spend ranked by prediction.

    Computed as 2 * sum(y * (n + 1 - rank)) / (n * sum(y)) - 1. It is about 0 for a random ranking, and 0 if total
    spend is zero. Each input row represents a set of tied rows and must have `row_count`, `average_rank`, `actual`
    (the sum of y) and `magnitude` (the sum of |y|).
    """
    count = F.sum("row_count")
    total = F.sum("actual").cast("double")
    weighted_sum = (count + 1) * total - F.sum(F.col("actual") * F.col("average_rank"))
    return F.when(
        F.abs(total) > _CANCELLATION_TOLERANCE * F.sum("magnitude"),
        2 * weighted_sum / (count * total) - 1,
    ).otherwise(0.0)


def with_bin_ranks(
    bins: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Add `average_rank` to bins that have a `row_count`. Use only with a fixed number of bins per group."""
    cumulative_count = F.sum("row_count").over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    )
    return bins.withColumn(
        "average_rank", average_rank(cumulative_count, F.col("row_count"))
    )


def compute_prediction_metrics(
    df: DataFrame, group_cols: Sequence[str], actual: str, prediction: str
) -> DataFrame:
    """Compute `row_count`, `mean_prediction`, `mean_actual`, `rmse` and exact `gini` per group, averaging ties."""
    score_totals = aggregate_by_score(
        df,
        group_cols,
        prediction,
        actual=actual,
        magnitude=F.abs(actual),
        error=squared_error(actual, prediction),
    )
    count = F.sum("row_count")
    return score_totals.groupBy(*group_cols).agg(
        count.alias("row_count"),
        (F.sum(F.col(prediction) * F.col("row_count")) / count).alias(
            "mean_prediction"
        ),
        (F.sum("actual") / count).alias("mean_actual"),
        F.sqrt(F.sum("error") / count).alias("rmse"),
        gini().alias("gini"),
    )


def approximate_gini(
    df: DataFrame, group_cols: Sequence[str], actual: str, prediction: str
) -> DataFrame:
    """Compute `row_count`, total `actual` and `gini` per group, with `gini` accurate to 0.003 * sum(|y|) / |sum(y)|.

    A quantile sketch splits each group into narrow bins whose rows are treated as tied. A prediction equal to a bin
    edge gets its own bin, so large ties do not reduce accuracy. Only sketches and bin sums are shuffled.
    """
    scores = checkpoint(
        df.select(F.struct(*group_cols).alias("_group"), actual, prediction)
    )
    quantiles = array_literal([i / _GINI_BINS for i in range(1, _GINI_BINS)], "double")
    edges = scores.groupBy("_group").agg(
        F.percentile_approx(prediction, quantiles).alias("_edges")
    )

    # Binary search for the number of edges below the prediction.
    binned = scores.join(broadcast_if_small(edges), "_group").withColumn(
        "_below", F.lit(0)
    )
    edges_below = F.col("_below")
    step = _GINI_BINS
    while step := step // 2:
        above_edge = F.get("_edges", edges_below + (step - 1)) < F.col(prediction)
        binned = binned.withColumn(
            "_below", F.when(above_edge, edges_below + step).otherwise(edges_below)
        )
    on_edge = null_as_false(F.get("_edges", edges_below) == F.col(prediction))

    bins = binned.groupBy(
        "_group", (2 * edges_below + on_edge.cast("int")).alias("_bin")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(actual).alias("actual"),
        F.sum(F.abs(actual)).alias("magnitude"),
    )
    totals = (
        with_bin_ranks(bins, ["_group"], F.desc("_bin"))
        .groupBy("_group")
        .agg(
            gini().alias("gini"),
            F.sum("row_count").alias("row_count"),
            F.sum("actual").alias("actual"),
        )
    )
    return totals.select("_group.*", "row_count", "actual", "gini")
