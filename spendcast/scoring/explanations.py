"""Feature attributions that explain how each customer's score differs from the baseline (average customer) score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.features import feature_names_array
from spendcast.model.ensemble import ValueModel
from spendcast.model.registry import PRODUCTION, Registry
from spendcast.sources.tables import table_path
from spendcast.store.online import read_serving_features


def explain(customers: DataFrame, model: ValueModel) -> DataFrame:
    """Return one attribution row per customer and feature. The input's `features` array must be in the model's order.

    `contribution` is the feature's exact Shapley value, with the scaler's means substituted for excluded features.
    A customer's contributions sum to `clv_prediction` minus `baseline_prediction`.
    """
    features = F.col("features")
    feature_index = F.col("place")
    scored = customers.withColumns(
        {
            "shares": model.contributions(features),
            "clv_prediction": model.predict(features),
        }
    )
    exploded = scored.select(
        "*", F.posexplode_outer("shares").alias("place", "contribution")
    )
    return exploded.select(
        "customer_id",
        feature_names_array(model.features)[feature_index].alias("feature"),
        features[feature_index].alias("feature_value"),
        "contribution",
        F.lit(model.baseline_prediction).alias("baseline_prediction"),
        "clv_prediction",
    )


def run_explanation(
    spark: SparkSession, *, store: str, registry: str, version: int | None = None
) -> DataFrame:
    """Compute feature attributions for the customers in the online store, using `version` (default: Production)."""
    model = Registry.open(spark, registry).pick(version, PRODUCTION)
    return explain(
        read_serving_features(spark, store, model.features).filter("readable"), model
    )


def explain_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to each customer's production score."""
    store = table_path(data_dir, "feature_records")
    registry = table_path(data_dir, "model_versions")
    return run_explanation(spark, store=store, registry=registry)
