"""Customer migration between value deciles across consecutive runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import array_literal, named_struct
from spendcast.operators.ranking import decile, aggregate_by_score
from spendcast.operators.skew import broadcast_if_small
from spendcast.scoring.log import (
    get_max_scores,
    filter_production_scores,
    collect_run_dates,
)
from spendcast.session import checkpoint
from spendcast.sources.tables import load

# Sentinel decile for a customer who is absent from a run.
ABSENT_DECILE = 0


def with_deciles(scores_df: DataFrame, run_col: str) -> DataFrame:
    """Add each score's `decile`, partitioned by `run_col`. Only distinct scores are ranked to find the boundaries."""
    ranked_df = aggregate_by_score(scores_df, [run_col], "clv_prediction").withColumn(
        "decile", decile()
    )
    lower_bounds = (
        F.expr(f"min(clv_prediction) FILTER (WHERE decile <= {decile_no})")
        for decile_no in range(1, 10)
    )
    boundaries_df = broadcast_if_small(
        ranked_df.groupBy(run_col).agg(F.array(*lower_bounds).alias("floors"))
    )
    decile_offset_sql = " + ".join(
        f"if(floors[{index}] <= clv_prediction, 0, 1)" for index in range(9)
    )
    return scores_df.join(boundaries_df, run_col).selectExpr(
        *scores_df.columns, f"1 + {decile_offset_sql} AS decile"
    )


def compute_decile_transitions(scores_df: DataFrame) -> DataFrame:
    """Count customers by `from_decile` (previous run) and `to_decile` (current run) for each run after the first."""
    run_dates = collect_run_dates(scores_df)
    run_dates_array = array_literal(run_dates, "date")
    indexed_df = scores_df.withColumn(
        "run_no", F.array_position(run_dates_array, F.col("run_date")).cast("int")
    )
    deciles_df = with_deciles(
        checkpoint(get_max_scores(indexed_df, "run_no")), "run_no"
    )
    # Emit each decile as its own run's `to_decile` and the next run's `from_decile`, so pairing them needs no join.
    partial_transitions = F.array(
        named_struct(
            run_no=F.col("run_no"), from_decile=ABSENT_DECILE, to_decile=F.col("decile")
        ),
        named_struct(
            run_no=F.col("run_no") + 1,
            from_decile=F.col("decile"),
            to_decile=ABSENT_DECILE,
        ),
    )
    transitions_df = (
        deciles_df.select("customer_id", F.inline(partial_transitions))
        .filter(F.col("run_no").between(2, len(run_dates)))
        .groupBy("run_no", "customer_id")
        .agg(
            F.max("from_decile").alias("from_decile"),
            F.max("to_decile").alias("to_decile"),
        )
    )
    counts_df = transitions_df.groupBy("run_no", "from_decile", "to_decile").agg(
        F.count("*").alias("customer_count")
    )
    return counts_df.select(
        F.element_at(run_dates_array, F.col("run_no")).alias("run_date"),
        "from_decile",
        "to_decile",
        F.element_at(run_dates_array, F.col("run_no") - 1).alias("previous_date"),
        "customer_count",
    )


def score_decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value decile transitions between consecutive production runs, with entries and exits as decile 0."""
    return compute_decile_transitions(
        filter_production_scores(load(spark, data_dir, "prediction_log"))
    )
