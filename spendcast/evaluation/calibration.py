"""Calibration of predicted probabilities against observed rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.evaluation.holdout import labelled_rows
from spendcast.model.registry import PRODUCTION, Registry
from spendcast.schemas import TARGET

# The predicted spend that maps to a purchase probability of 0.5.
EVEN_ODDS_SPEND = 100


def calibration_curve(
    df: DataFrame, outcome_col: str, score_col: str, bins: int = 10
) -> DataFrame:
    """Return the mean outcome and mean score per non-empty equal-width bin. Scores on an edge fall in the lower bin.

    The query fails if a score is outside [0, 1] or an outcome is not 0 or 1.
    """
    validated_df = df.select(
        _validate_column(
            outcome_col, F.col(outcome_col).isin(0, 1), "outcomes must be 0 or 1"
        ).alias("outcome"),
        _validate_column(
            score_col, F.col(score_col).between(0, 1), "scores must lie between 0 and 1"
        ).alias("score"),
    )
    bin_index = sum(
        ((F.col("score") > edge / bins).cast("int") for edge in range(1, bins)),
        F.lit(0),
    )
    return validated_df.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("row_count"),
        F.avg("outcome").alias("prob_true"),
        F.avg("score").alias("prob_pred"),
    )


def purchase_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of the production model's predicted spend, mapped to a purchase probability."""
    model = Registry.of_tables(spark, data_dir).in_stage(PRODUCTION)
    scored_df = labelled_rows(spark, data_dir).select(
        TARGET, F.greatest(model.predict(), F.lit(0.0)).alias("spend")
    )
    probabilities_df = scored_df.select(
        (F.col(TARGET) > 0).cast("int").alias("bought"),
        (F.col("spend") / (F.col("spend") + EVEN_ODDS_SPEND)).alias("chance"),
    )
    return calibration_curve(probabilities_df, "bought", "chance")


def _validate_column(name: str, is_valid: Column, rule: str) -> Column:
    error_message = F.concat_ws(
        " ",
        F.lit(f"{rule}, found"),
        F.coalesce(F.col(name).cast("string"), F.lit("null")),
    )
    return F.when(is_valid, F.col(name)).otherwise(F.raise_error(error_message))
