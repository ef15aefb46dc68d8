"""Feature set experiments: run a training file with arbitrary columns through all stages, without a model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.evaluation.limits import FAIRNESS_ATTRIBUTE
from spendcast.functions.features import finite_features
from spendcast.model.boosting import TreeSettings
from spendcast.plans.weekly_training import train_and_evaluate
from spendcast.schemas import TARGET
from spendcast.sources.exchange import read_training_file, require_columns
from spendcast.store.records import build_record_entries, with_decoded_features
from spendcast.training.prepare import PreparedSets


def run_trial(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    target: str = TARGET,
    fairness_attribute: str = FAIRNESS_ATTRIBUTE,
    max_depth: int = TreeSettings.max_depth,
    tree_count: int = TreeSettings.tree_count,
    min_leaf_rows: int = TreeSettings.min_leaf_rows,
) -> DataFrame:
    """Prepare, train and evaluate on a training file's features, then score every row directly and as served.

    Writes the same outputs as `weekly-training`. Returns each row with its `split` ('unlabelled' if it has no target),
    its `scaled` features, the saved model's `prediction`, and the `served_prediction` for the row encoded as a text
    record, where missing values are omitted and default to 0. Every row also includes the model's `feature_names`
    and `impact_ratio`.
    """
    df = read_training_file(spark, data, target)
    if fairness_attribute != FAIRNESS_ATTRIBUTE:
        require_columns(df, [fairness_attribute], data)
    settings = TreeSettings(max_depth, tree_count, min_leaf_rows=min_leaf_rows)
    model, metrics = train_and_evaluate(
        df, None, output, settings=settings, fairness_attribute=fairness_attribute
    )

    splits = (
        PreparedSets(spark, f"{output}/prepared").unscaled().select("row_id", "split")
    )
    with_split = df.join(splits, "row_id", "left").fillna({"split": "unlabelled"})
    scaled = F.struct(*model.scaler.scaled_columns()).alias("scaled")
    scored_row = F.struct("*", scaled, model.predict().alias("prediction")).alias(
        "_row"
    )
    features_df = with_split.select(scored_row, *finite_features(model.features))
    records = features_df.select(
        "_row", build_record_entries(model.features).alias("entries")
    )
    return with_decoded_features(records, model.features).select(
        "_row.*",
        model.predict(F.col("features")).alias("served_prediction"),
        F.lit(",".join(sorted(model.features))).alias("feature_names"),
        F.lit(metrics.impact_ratio).cast("double").alias("impact_ratio"),
    )
