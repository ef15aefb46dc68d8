"""Exact ranks and running totals over groups of any size.

A window partitioned by group would sort an entire scoring run or country in one task, so these operators use range
partitioning (see `ranges`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import ColumnOrName, as_column
from spendcast.functions.numbers import floor_div
from spendcast.operators.ranges import (
    RANGE_ID_COL,
    assign_range_ids,
    union_range_summaries,
)
from spendcast.session import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: ColumnOrName,
) -> DataFrame:
    """Add each measure's inclusive running total as `<name>_through` and its group total as `<name>_total`.

    `order_by` must be unique within a group, and measures must not be null.
    """
    return _with_running_totals_by_range(df, group_cols, order_by, measures).drop(
        RANGE_ID_COL
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `list_position`, the 1-based row number within each group, and `group_size`."""
    return _with_positions_by_range(df, group_cols, order_by).drop(RANGE_ID_COL)


def with_tied_ranks(
    df: DataFrame, group_cols: Sequence[str], score: str, tie_breaker: str
) -> DataFrame:
    """Rank by descending score, adding the `with_positions` columns and each tie's `average_rank` and `last_position`.

    A tie may span many ranges. Its bounds are computed from one row per range and joined back by range, so even a
    score shared by a third of the rows does not become a hot key.
    """
    ranked = checkpoint(
        _with_positions_by_range(df, group_cols, [F.desc(score), tie_breaker])
    )
    ranked = ranked.withColumn("_tie", F.struct(*group_cols, score))
    range_bounds = ranked.groupBy("_tie", RANGE_ID_COL).agg(
        F.min("list_position").alias("_from"), F.max("list_position").alias("_to")
    )
    tie_window = Window.partitionBy("_tie")
    first = F.min("_from").over(tie_window)
    last = F.max("_to").over(tie_window)
    tie_ranks = range_bounds.select(
        "_tie",
        RANGE_ID_COL,
        ((first + last) / 2).alias("average_rank"),
        last.alias("last_position"),
    )
    return ranked.join(tie_ranks, ["_tie", RANGE_ID_COL]).drop("_tie", RANGE_ID_COL)


def aggregate_by_score(
    df: DataFrame, group_cols: Sequence[str], score: str, **sums: ColumnOrName
) -> DataFrame:
    """Aggregate to one row per group and distinct score, for results that need ranks but not individual rows.

    Columns: `row_count`, the requested sums, the `average_rank` of the tie by descending score, and `group_size`.
    """
    score_totals = df.groupBy(*group_cols, score).agg(
        F.count("*").alias("row_count"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    cumulative = with_running_totals(
        score_totals, group_cols, [F.desc(score)], _rows="row_count"
    )
    ranked = cumulative.withColumn(
        "average_rank", average_rank(F.col("_rows_through"), F.col("row_count"))
    )
    return ranked.withColumnRenamed("_rows_total", "group_size").drop("_rows_through")


def compute_quantile_edges(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    num_bins: int,
    weight: str = "1",
) -> DataFrame:
    """Compute exact quantile `edges` per group.

    For k from 1 to num_bins - 1, edge k is the ceil(k * n / num_bins)-th smallest of the group's n non-null values.
    For pre-aggregated input, `weight` names the column that holds the row counts.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.expr(f"sum({weight}) AS count"))
    )
    cumulative = with_running_totals(counts, group_cols, [value], count="count")
    running_count = F.col("count_through")
    total = F.col("count_total")
    edges_below = floor_div((running_count - F.col("count")) * num_bins, total)
    edge_count = (
        F.least(floor_div(running_count * num_bins, total), F.lit(num_bins - 1))
        - edges_below
    )
    edge_values = cumulative.filter(edge_count > 0).withColumn(
        "_edges", F.array_repeat(value, edge_count.cast("int"))
    )
    return edge_values.groupBy(*group_cols).agg(
        F.sort_array(F.flatten(F.collect_list("_edges"))).alias("edges")
    )


def average_rank(last_position: Column, tie_count: Column) -> Column:
    """Return the mean position of `tie_count` consecutive rows ending at `last_position`."""
    return last_position - (tie_count - 1) / 2


def decile() -> Column:
    """Return the decile, 1 (top) to 10 (bottom), from `average_rank` and `group_size`. Tied rows share a decile."""
    doubled_midpoint = (2 * F.col("average_rank") - 1).cast("bigint")
    return (floor_div(doubled_midpoint * 5, F.col("group_size")) + 1).cast("int")


def _with_positions_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    numbered = _with_running_totals_by_range(
        df, group_cols, order_by, {"_rows": F.lit(1)}
    )
    return numbered.withColumnsRenamed(
        {"_rows_through": "list_position", "_rows_total": "group_size"}
    )


def _with_running_totals_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: dict[str, ColumnOrName],
) -> DataFrame:
    partitioned = assign_range_ids(df, [*group_cols, *order_by])
    range_sums = partitioned.groupBy(*group_cols, RANGE_ID_COL).agg(
        *(F.sum(column).alias(name) for name, column in measures.items())
    )

    range_window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary_struct = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(all_ranges).alias(f"{name}_total") for name in measures),
    )
    summaries = range_sums.select(
        *group_cols, RANGE_ID_COL, summary_struct.alias("_opening")
    )

    is_data = F.col("_opening").isNull()
    running_window = (
        Window.partitionBy(*group_cols, RANGE_ID_COL)
        .orderBy(is_data, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, column in measures.items():
        sum_in_range = F.sum(F.when(is_data, as_column(column))).over(running_window)
        totals[f"{name}_through"] = (
            F.first(f"_opening.{name}_before").over(running_window) + sum_in_range
        )
        totals[f"{name}_total"] = F.first(f"_opening.{name}_total").over(running_window)
    return (
        union_range_summaries(partitioned, summaries)
        .withColumns(totals)
        .filter(is_data)
        .drop("_opening")
    )
