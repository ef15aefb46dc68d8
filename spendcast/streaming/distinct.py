"""Exact distinct counts on a stream, which Spark's streaming aggregations do not support.

Each key is emitted only on its first occurrence, so a regular count downstream gives the distinct count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. With a (column, delay) `watermark`, state for old rows is evicted.

    Streaming deduplication shuffles every row. Deduplicating within each Arrow batch first prevents a hot key from
    overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    pre_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    return (
        pre_deduped_df.withWatermark(*watermark) if watermark else pre_deduped_df
    ).dropDuplicates()
