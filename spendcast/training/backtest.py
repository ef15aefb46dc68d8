"""End-to-end out-of-time backtest: train on one year's raw purchases, then predict the following year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.defaults import LAST_MATURED_CUTOFF
from spendcast.features.labels import HORIZON_MONTHS, with_label
from spendcast.features.purchases import compute_purchase_features
from spendcast.functions.times import add_months
from spendcast.model.boosting import TreeSettings, train_model
from spendcast.operators.metrics import compute_prediction_metrics
from spendcast.schemas import SITE_FEATURES, TARGET
from spendcast.session import checkpoint, new_run_dir
from spendcast.sources.exchange import read_purchases, write_report
from spendcast.sources.tables import table_path, write_table


def build_labelled_purchase_features(
    invoice_lines_df: DataFrame, cutoff: date
) -> DataFrame:
    """Build labelled purchase features as of `cutoff`. Site features are set to 0 for model registry compatibility."""
    features_df = compute_purchase_features(invoice_lines_df, cutoff).withColumns(
        dict.fromkeys(SITE_FEATURES, F.lit(0))
    )
    return with_label(features_df, invoice_lines_df, cutoff)


def run_backtest(
    spark: SparkSession, *, invoices: str, output: str, cutoff: date
) -> DataFrame:
    """Predict spend for the twelve months from `cutoff` using a model trained on the preceding twelve months.

    No data on or after `cutoff` leaks into the model. Writes <output>/model, <output>/predictions and <output>/metrics.
    """
    invoice_lines_df = read_purchases(spark, invoices)
    train_df = checkpoint(
        build_labelled_purchase_features(
            invoice_lines_df, add_months(cutoff, -HORIZON_MONTHS)
        )
    )
    model = train_model(train_df, TreeSettings(), row_id="customer_id")
    model.save(spark, f"{output}/model")

    scored_df = build_labelled_purchase_features(invoice_lines_df, cutoff).select(
        "customer_id", TARGET, model.predict().alias("prediction")
    )
    predictions_df = write_table(scored_df, f"{output}/predictions")
    write_report(
        compute_prediction_metrics(predictions_df, [], TARGET, "prediction"),
        f"{output}/metrics",
    )
    return predictions_df


def backtest_from_raw(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_MATURED_CUTOFF
) -> DataFrame:
    """Return each buyer's actual and predicted spend for the year after `cutoff`, training on the year before."""
    invoices = table_path(data_dir, "invoice_lines")
    return run_backtest(
        spark, invoices=invoices, output=new_run_dir(spark, "backtest"), cutoff=cutoff
    )
