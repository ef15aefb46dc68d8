"""Reshaping between wide format (one column per feature or attribute) and long format (one row per name)."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    label_col: str, value_col: str, columns: Mapping[object, Column]
) -> Column:
    """Return a generator expression for `select` that emits a (`label_col`, `value_col`) row per `columns` entry."""
    stack_args = [
        arg for name, column in columns.items() for arg in (F.lit(name), column)
    ]
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, value_col)


def summarize_features(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute the named SQL aggregates, returning one row per group and `feature`.

    Aggregates may use the placeholders {name} and {index} for the feature's name and position. All features are
    aggregated in a single pass in wide format, and only the result is unpivoted.
    """
    fields = ", ".join(
        f"{aggregate} AS `{alias}`" for alias, aggregate in aggregates.items()
    )
    summaries = ", ".join(
        f"struct('{name}' AS feature, {fields.format(name=name, index=index)})"
        for index, name in enumerate(features)
    )
    wide = df.groupBy(*group_cols).agg(F.expr(f"array({summaries}) AS _summaries"))
    return wide.select(*group_cols, F.inline("_summaries"))


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row. `df` is evaluated twice, so it should be cheap or checkpointed."""
    summary = df.agg(*(column.alias(name) for name, column in aggregates.items()))
    values = summary.first()
    return df.withColumns(
        {
            field.name: F.lit(values[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )
