"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the greatest `order_by` for each key, plus `extra_aggs` over all of the key's rows.

    Uses an aggregate instead of a window, so each task shuffles one candidate per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest"),
        *extra_aggs
    )
    extra_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, "_newest.*", *extra_cols).select(
        *df.columns, *extra_cols
    )
