"""Range partitioning for windows over groups that are too large for one task.

Rows are split, in window order, into ranges of roughly equal size. A summary with one row per group and range carries
the state of the preceding ranges, so the window can run on each range independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import ColumnOrName
from spendcast.session import checkpoint, get_shuffle_partitions

RANGE_ID_COL = "_range"


def assign_range_ids(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add `RANGE_ID_COL`, which increases with `order_by`.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same partitioning.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COL, F.spark_partition_id()
        )
    )


def union_range_summaries(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Union rows with their range summaries, one range per task. The extra rows are cheaper than a join."""
    combined = df.unionByName(summaries, allowMissingColumns=True)
    return combined.repartitionById(
        get_shuffle_partitions(df.sparkSession), RANGE_ID_COL
    )
