"""Helpers for reading tables as streams and running streaming queries, either over available input or indefinitely."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spendcast.errors import CheckFailedError, JobError
from spendcast.schemas import NUMBER_IDS, TABLE_SCHEMAS, with_id_type
from spendcast.sources import folders
from spendcast.sources.tables import parse_schema

FLUSH_INTERVAL = "300 seconds"

# Defaults for keys the session has not set. State is stored on disk, and no job here needs no-data micro-batches.
_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int | None = None,
    id_type: str = NUMBER_IDS,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with the table's declared schema.

    Each micro-batch reads all new files, or only the oldest `files_per_batch`, leaving the rest for later batches.
    """
    schema = parse_schema(with_id_type(TABLE_SCHEMAS[table_name], id_type))
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_source_path(spark, path))
        .selectExpr(*schema.names)
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of text files, or a single file, as a stream with one line per row in the `value` column."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema("value string")
        .text(_to_source_path(spark, path))
    )


def require_matching_checkpoint(
    spark: SparkSession, target: str, checkpoint_dir: str
) -> None:
    """Raise if batch-partitioned output has no checkpoint: batch numbers would restart at 0 and look like replays."""
    if folders.list_children(spark, target) and not folders.exists(
        spark, checkpoint_dir
    ):
        raise CheckFailedError(
            f"{target} holds the output of an earlier stream, whose progress is not at {checkpoint_dir}"
        )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, continuous: bool
) -> None:
    """Process all input since the last checkpoint and stop, or trigger every `FLUSH_INTERVAL` if `continuous`."""
    trigger = (
        {"processingTime": FLUSH_INTERVAL} if continuous else {"availableNow": True}
    )
    with _use_streaming_conf(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    continuous: bool,
) -> None:
    """Run a stream, passing each batch's new or updated rows to `batch_fn`. A batch may be replayed after a restart.

    A `JobError` from `batch_fn` terminates the query and is re-raised unwrapped.
    """
    job_errors = []

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        try:
            batch_fn(batch_df, batch_no)
        except JobError as error:
            job_errors.append(error)
            raise

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    try:
        run_stream(stream_df.sparkSession, writer, checkpoint_dir, continuous)
    except StreamingQueryException:
        if job_errors:
            raise job_errors[0] from None
        raise


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return spark.readStream.options(
        **{"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, since file sources require a directory or a glob."""
    return re.sub(r"[^/]+$", r"{\g<0>}", path) if folders.is_file(spark, path) else path


@contextmanager
def _use_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config at start, so reverting is safe."""
    missing_keys = [key for key in _STREAMING_CONF if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, _STREAMING_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
