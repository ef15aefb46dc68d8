"""Train the customer value model from a training file, holding out 20% of the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.features import has_label
from spendcast.model.boosting import TreeSettings, train_model
from spendcast.model.ensemble import ValueModel
from spendcast.operators.split import TRAIN, with_exact_split
from spendcast.schemas import TARGET
from spendcast.session import new_run_dir
from spendcast.sources.exchange import read_training_file
from spendcast.sources.tables import table_path


def run_training(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    target: str = TARGET,
    max_depth: int = TreeSettings.max_depth,
    tree_count: int = TreeSettings.tree_count,
    learning_rate: float = TreeSettings.learning_rate,
    min_leaf_rows: int = TreeSettings.min_leaf_rows,
) -> DataFrame:
    """Train boosted trees, save them with their scaler and training error, and return the saved model's predictions."""
    labelled_df = with_exact_split(
        read_training_file(spark, data, target).filter(has_label()), "row_id"
    )
    hyperparams = TreeSettings(max_depth, tree_count, learning_rate, min_leaf_rows)
    train_model(labelled_df.filter(F.col("split") == TRAIN), hyperparams).save(
        spark, output
    )
    return labelled_df.select(
        "row_id",
        "split",
        TARGET,
        ValueModel.load(spark, output).predict().alias("prediction"),
    )


def train_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 trees of depth 5 to predict twelve-month spend, then score both the training and holdout rows."""
    return run_training(
        spark,
        data=table_path(data_dir, "labelled_features"),
        output=new_run_dir(spark, "model"),
    )
