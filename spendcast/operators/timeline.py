"""Skew-resistant operations on each key's timeline: previous and next values, row numbers and as-of joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import null_as_false
from spendcast.operators import ranking
from spendcast.operators.ranges import (
    RANGE_ID_COL,
    assign_range_ids,
    union_range_summaries,
)


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows ordered by time within each `key`.

    A regular key is a single window partition, while `hot` keys (see `skew.detect_hot_keys`) are range partitioned
    (see `ranges`). Results do not depend on which keys are marked hot. `all_hot` treats every key as hot, which skips
    the scan for regular rows.
    """

    key: str
    hot: Sequence = ()
    all_hot: bool = False

    def with_previous(
        self, df: DataFrame, order_by: Sequence[str], name: str, value: Column
    ) -> DataFrame:
        """Add `name`, the nearest non-null `value` among the key's earlier rows."""
        return self._carry(df, order_by, name, value, forward=True)

    def with_next(
        self, df: DataFrame, order_by: Sequence[str], name: str, value: Column
    ) -> DataFrame:
        """Add `name`, the nearest non-null `value` among the key's later rows."""
        return self._carry(df, order_by, name, value, forward=False)

    def with_positions(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add the 1-based `list_position` within each key, and `group_size`. `order_by` must be unique within a key."""
        regular_df, hot_df = self._split(df)
        key_window = Window.partitionBy(self.key).orderBy(*order_by)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        regular_df = regular_df.withColumns(
            {
                "list_position": F.row_number().over(key_window).cast("bigint"),
                "group_size": F.count("*").over(full_window),
            }
        )
        return (
            regular_df
            if hot_df is None
            else regular_df.union(ranking.with_positions(hot_df, [self.key], order_by))
        )

    def join_as_of(
        self, df: DataFrame, row_time: str, versions: DataFrame, version_time: str
    ) -> DataFrame:
        """Left join each row to its key's latest version at or before the row's time.

        `versions` must have one row per key and time. Each version is forward-filled as a single struct, so its nulls
        are not filled from older versions. Rows and versions are unioned and sorted, which avoids a range join.
        """
        version_struct = F.struct(
            *(name for name in versions.columns if name != self.key)
        )
        version_rows = versions.select(
            self.key,
            F.col(version_time).alias("_time"),
            F.lit(False).alias("_is_row"),
            version_struct.alias("_version"),
        )
        # The hash lets a hot key's rows with the same timestamp fall into different ranges.
        probe_rows = df.withColumns(
            {
                "_time": F.col(row_time),
                "_is_row": F.lit(True),
                "_hash": F.hash(*df.columns),
            }
        )
        combined = probe_rows.unionByName(version_rows, allowMissingColumns=True)
        filled = self.with_previous(
            combined, ["_time", "_is_row", "_hash"], "_found", F.col("_version")
        )
        return filled.filter("_is_row").select(*df.columns, "_found.*")

    def in_one_shuffle(
        self, df: DataFrame, transform: Callable[["Timeline", DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform(timeline, df)`, whose aggregates and windows must all be scoped to a single key.

        Regular keys are repartitioned once, and every step reuses that partitioning. Hot keys are transformed
        separately, so they stay distributed across tasks and do not force another shuffle of the other rows.
        """
        regular_df, hot_df = self._split(df)
        regular_df = transform(Timeline(self.key), regular_df.repartition(self.key))
        return (
            regular_df
            if hot_df is None
            else regular_df.union(transform(Timeline(self.key, all_hot=True), hot_df))
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into regular-key and hot-key rows. The latter is None if no keys are marked hot."""
        is_hot = F.lit(True) if self.all_hot else F.col(self.key).isin(list(self.hot))
        return df.filter(~null_as_false(is_hot)), (
            df.filter(is_hot) if self.hot or self.all_hot else None
        )

    def _carry(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        name: str,
        value: Column,
        forward: bool,
    ) -> DataFrame:
        direction, last_by = (F.asc, F.max_by) if forward else (F.desc, F.min_by)
        sort_cols = [direction(column) for column in order_by]
        regular_df, hot_df = self._split(df.withColumn("_value", value))
        regular_df = regular_df.withColumn(
            name, _last_value([self.key], sort_cols)
        ).drop("_value")
        if hot_df is None:
            return regular_df

        partition_cols = [self.key, RANGE_ID_COL]
        partitioned = assign_range_ids(hot_df, [self.key, *order_by])
        last_in_range = last_by(
            "_value", F.when(F.col("_value").isNotNull(), F.struct(*order_by))
        )
        summaries = (
            partitioned.groupBy(*partition_cols)
            .agg(last_in_range.alias("_value"))
            .withColumns(
                {
                    "_value": _last_value([self.key], [direction(RANGE_ID_COL)]),
                    "_opens": F.lit(True),
                }
            )
        )
        is_data = F.col("_opens").isNull()
        filled = union_range_summaries(partitioned, summaries).withColumn(
            name, _last_value(partition_cols, [is_data, *sort_cols])
        )
        return regular_df.union(filled.filter(is_data).select(*regular_df.columns))


def _last_value(partition_cols: Sequence[str], order_by: Sequence[Column]) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_value", ignorenulls=True).over(preceding_rows)
