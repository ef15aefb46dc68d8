"""A/B testing: group assignment, covariate balance checks and result readouts."""

from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.features.labels import with_spend_during
from spendcast.functions.draws import SEED, uniform
from spendcast.functions.features import finite_features
from spendcast.model.registry import READY_FOR_CANARY, Registry
from spendcast.operators.reshape import summarize_features
from spendcast.release.contest import Contest
from spendcast.schemas import FEATURES, NUMBER_IDS
from spendcast.scoring.log import PRODUCTION_RUN, filter_by_run_dates
from spendcast.scoring.requests import active_customers
from spendcast.session import new_run_dir
from spendcast.sources.exchange import read_purchases, read_requests, write_csv
from spendcast.sources.tables import (
    read_id_type,
    get_id_type,
    load,
    read_table,
    create_small_df,
    table_path,
)
from spendcast.store.history import get_latest_snapshots
from spendcast.store.online import read_serving_features

CONTROL, TREATMENT = GROUPS = ("control", "treatment")
TEST_DAYS = 30

_LAST_TEST_START = date(2025, 6, 1)
# Merging partial variances introduces floating-point error, so force the variance of a constant column to exactly 0.
_MOMENT_AGGREGATES = {
    "count": "count({name})",
    "mean": "avg({name})",
    "variance": "var_samp({name}) * int(min({name}) < max({name}))",
}


def assign_random_group(seed: int = SEED) -> Column:
    """Assign control or treatment with equal probability.

    The group depends only on the customer ID and seed, so adding customers does not change existing assignments.
    """
    return F.when(uniform("experiment", seed, "customer_id") < 0.5, CONTROL).otherwise(
        TREATMENT
    )


def assign_group_by_parity() -> Column:
    """Assign even IDs to control and odd IDs to treatment. Used for tests that have no assignment file."""
    return F.when(F.col("customer_id") % 2 == 0, CONTROL).otherwise(TREATMENT)


def read_assignments(
    spark: SparkSession, path: str, id_type: str = NUMBER_IDS
) -> DataFrame:
    """Read the (`customer_id`, `ab_group`) assignments written by `run_ab_setup`."""
    df = spark.read.csv(
        path,
        f"CustomerID {id_type}, group string",
        header=True,
        escape='"',
        mode="FAILFAST",
    )
    return df.toDF("customer_id", "ab_group")


def compute_group_balance(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each group's count and mean, and the standardized mean difference (using the pooled SD), per feature."""
    member_features = members.join(
        get_latest_snapshots(snapshots), "customer_id"
    ).select("ab_group", *finite_features())
    moments = summarize_features(
        member_features, ["ab_group"], FEATURES, **_MOMENT_AGGREGATES
    )
    feature_names = create_small_df(
        members.sparkSession, ({"feature": name} for name in FEATURES), "feature string"
    )
    pivoted = (
        feature_names.join(moments, "feature", "left")
        .groupBy("feature")
        .agg(*_pivot_by_group("count", "mean", "variance"))
    )
    pooled_stddev = F.sqrt(
        (F.col("control_variance") + F.col("treatment_variance")) / 2
    )
    return pivoted.fillna(0, _group_column_names("count")).select(
        "feature",
        *_group_column_names("count", "mean"),
        F.try_divide(_mean_difference(), pooled_stddev).alias("standardized_diff"),
    )


def compute_ab_test_readout(
    members: DataFrame, invoice_lines: DataFrame, start: date, days: int = TEST_DAYS
) -> DataFrame:
    """Return one row with each group's size, buyer count and mean spend, the mean difference and its standard error."""
    member_spend = with_spend_during(
        members, invoice_lines, start, start + timedelta(days), "spend"
    )
    group_stats = summarize_features(
        member_spend,
        ["ab_group"],
        ["spend"],
        **_MOMENT_AGGREGATES,
        buyers="count_if(spend > 0)",
    )
    pivoted = group_stats.withColumnRenamed("count", "members").agg(
        *_pivot_by_group("members", "buyers", "mean", "variance")
    )
    variance = sum(
        F.col(f"{group}_variance") / F.col(f"{group}_members") for group in GROUPS
    )
    return pivoted.select(
        *_group_column_names("members", "buyers", "mean"),
        _mean_difference().alias("difference"),
        F.sqrt(variance).alias("standard_error"),
    ).fillna(0, _group_column_names("members", "buyers"))


def run_ab_setup(
    spark: SparkSession,
    *,
    requests: str,
    store: str,
    registry: str,
    output: str,
    run_id: str,
    challenger_version: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Assign active customers to control or treatment, and score them with the champion and challenger models.

    Overwrites `assignments`, `champion` and `challenger` under <output>/run_id=<id>. The challenger defaults to the
    Ready-for-Canary version. Customers without a valid feature record are assigned but not scored.
    """
    models = Contest.of(
        Registry.open(spark, registry), challenger_version, READY_FOR_CANARY
    )
    run_dir = f"{output}/run_id={quote(run_id, safe='')}"
    valid_records = read_serving_features(spark, store, models.features).filter(
        "readable"
    )
    customers = active_customers(
        read_requests(spark, requests), get_id_type(valid_records)
    )
    write_csv(
        customers.withColumn("group", assign_random_group(seed)).toDF(
            "CustomerID", "group"
        ),
        f"{run_dir}/assignments",
    )

    members = read_assignments(
        spark, f"{run_dir}/assignments", get_id_type(valid_records)
    )
    return members.join(
        models.score(valid_records.join(members, "customer_id", "left_semi"), run_dir),
        "customer_id",
        "left",
    )


def run_ab_balance(
    spark: SparkSession, *, assignments: str, snapshots: str
) -> DataFrame:
    """Check that the groups in an assignment file are balanced on every feature."""
    history = read_table(
        spark,
        snapshots,
        "feature_snapshots",
        read_id_type(spark, snapshots) or NUMBER_IDS,
    )
    return compute_group_balance(
        read_assignments(spark, assignments, get_id_type(history)), history
    )


def run_ab_readout(
    spark: SparkSession,
    *,
    assignments: str,
    invoices: str,
    start: date,
    days: int = TEST_DAYS,
) -> DataFrame:
    """Compare spend between the groups in an assignment file over `days` days from `start`."""
    invoice_lines = read_purchases(spark, invoices)
    return compute_ab_test_readout(
        read_assignments(spark, assignments, get_id_type(invoice_lines)),
        invoice_lines,
        start,
        days,
    )


def ab_test_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer's test group, and their scores by the Production and the Ready-for-Canary model."""
    return run_ab_setup(
        spark,
        requests=table_path(data_dir, "score_requests"),
        store=table_path(data_dir, "feature_records"),
        registry=table_path(data_dir, "model_versions"),
        output=new_run_dir(spark, "ab-tests"),
        run_id="adhoc",
    )


def ab_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the balance between active customers with even and odd IDs, using their latest feature snapshots."""
    members = active_customers(load(spark, data_dir, "score_requests")).withColumn(
        "ab_group", assign_group_by_parity()
    )
    return compute_group_balance(members, load(spark, data_dir, "feature_snapshots"))


def ab_test_readout(
    spark: SparkSession, data_dir: str, start: date = _LAST_TEST_START
) -> DataFrame:
    """Compare 30-day buyer counts and spend between even and odd customer IDs in the production run on `start`."""
    run_scores = filter_by_run_dates(
        load(spark, data_dir, "prediction_log"), [start]
    ).filter(F.col("run_kind") == PRODUCTION_RUN)
    members = (
        run_scores.select("customer_id")
        .distinct()
        .withColumn("ab_group", assign_group_by_parity())
    )
    return compute_ab_test_readout(
        members, load(spark, data_dir, "invoice_lines"), start
    )


def _pivot_by_group(*metrics: str) -> list[Column]:
    return [
        F.max(F.when(F.col("ab_group") == group, F.col(metric))).alias(
            f"{group}_{metric}"
        )
        for metric in metrics
        for group in GROUPS
    ]


def _group_column_names(*metrics: str) -> list[str]:
    return [f"{group}_{metric}" for metric in metrics for group in GROUPS]


def _mean_difference() -> Column:
    return F.col("treatment_mean") - F.col("control_mean")
