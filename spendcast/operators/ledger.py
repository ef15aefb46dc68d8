"""Exact distinct counts over trailing windows, computed from additive daily counts.

Each occurrence of an item keeps it in a trailing window for `width` days, and overlapping intervals merge. Marking
the first occurrence (open) and last occurrence (close) of each merged interval makes the distinct count additive:

    distinct items in the `width` days up to day t  =  opens up to t  -  closes up to t - width

Any number of windows can then be computed from one small table with a row per key and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import null_as_false


def build_daily_ledger(
    df: DataFrame, key: str, day: str, item: str, amount: str, widths: Sequence[int]
) -> DataFrame:
    """Aggregate per key and day: total `amount` and the `first_seen`, `opened_<width>` and `closed_<width>` counts.

    Null items contribute to the amount but are not counted. Rows are pre-aggregated by day, so each item's window
    partition has at most one row per calendar day.
    """
    item_days = df.groupBy(key, item, day).agg(F.sum(amount).alias(amount))
    item_window = Window.partitionBy(key, item).orderBy(day)
    with_gaps = item_days.withColumns(
        {
            "_since": F.datediff(day, F.lag(day).over(item_window)),
            "_until": F.datediff(F.lead(day).over(item_window), day),
        }
    )
    has_item = F.col(item).isNotNull()
    return with_gaps.groupBy(key, day).agg(
        F.sum(amount).alias(amount),
        F.count_if(has_item & F.col("_since").isNull()).alias("first_seen"),
        *(
            F.count_if(has_item & ~null_as_false(F.col("_since") < width)).alias(
                f"opened_{width}"
            )
            for width in widths
        ),
        *(
            F.count_if(has_item & ~null_as_false(F.col("_until") < width)).alias(
                f"closed_{width}"
            )
            for width in widths
        ),
    )
