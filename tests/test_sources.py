"""Tests for table upserts, data exchange files and the shared directory."""

import math
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendcast.errors import MissingInputError
from spendcast.schemas import FEATURES, TARGET
from spendcast.session import checkpoint, new_run_dir, get_shared_dir
from spendcast.sources.exchange import (
    read_requests,
    read_scores,
    read_training_file,
    write_csv,
    write_scores,
)
from spendcast.sources.tables import load, create_small_df
from spendcast.sources.upserts import BlockTable, KeyedTable
from tests.compare import assert_same_rows, collect_sorted_tuples

SCHEMA = "key bigint, age int, value string"


def make_df(spark, *rows):
    return create_small_df(
        spark,
        (dict(zip(("key", "age", "value"), row, strict=True)) for row in rows),
        SCHEMA,
    )


def with_single_block(df):
    return df.withColumn("block", F.lit(0))


def make_partially_failing_df(spark):
    value = F.when(F.col("id") < 7, "half").otherwise(
        F.raise_error("stopped on purpose")
    )
    return spark.range(0, 8, 1, 8).select(
        F.col("id").alias("key"), F.lit(9).alias("age"), value.alias("value")
    )


def test_upsert_keeps_latest_row_and_breaks_ties_by_last_write(spark, out):
    table = KeyedTable(spark, out, SCHEMA, keys=["key"], newest_by=["age"])
    assert not table.exists() and collect_sorted_tuples(table.read()) == []
    for batch in (
        [(1, 5, "a"), (2, 5, "b")],
        [(1, 4, "stale"), (3, 1, "c")],
        [(2, 5, None)],
        [(3, 1, "c")],
        [],
    ):
        table.upsert(make_df(spark, *batch))
    assert collect_sorted_tuples(table.read()) == [
        (1, 5, "a"),
        (2, 5, None),
        (3, 1, "c"),
    ]
    assert table.superseded()
    assert not any(
        superseded_path in path
        for superseded_path in table.superseded()
        for path in table.read().inputFiles()
    )


def test_failed_write_leaves_previous_table_version_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, keys=["key"])
    block_table = BlockTable(spark, str(tmp_path / "blocks"), SCHEMA)
    writers = {
        keyed_table.read: keyed_table.upsert,
        block_table.read: lambda df: block_table.replace_blocks(with_single_block(df)),
    }
    for read, write in writers.items():
        write(make_df(spark, (1, 1, "before")))
        with pytest.raises(SparkRuntimeException):
            write(make_partially_failing_df(spark))
        assert collect_sorted_tuples(read()) == [(1, 1, "before")]
        write(make_df(spark, (1, 1, "after")))
        assert collect_sorted_tuples(read()) == [(1, 1, "after")]


def test_training_file_round_trips_through_csv(spark, awkward, out):
    features_df = load(spark, awkward, "labelled_features")
    write_csv(features_df, out)
    assert_same_rows(read_training_file(spark, out).toArrow(), features_df.toArrow())


def test_csv_header_accepts_exchange_column_names_in_any_order(spark, tmp_path):
    other_features = [name for name in FEATURES if name not in ("tenure", "monetary")]
    header = ",".join(
        [TARGET, "T", "monetary", "note", "CustomerID", "EventTime", *other_features]
    )
    trailing_fields = "x,101,2024-07-01 02:00:00" + ",1" * len(other_features)
    lines = [f"5,3.0,nan,{trailing_fields}", f",nan,inf,{trailing_fields}"]
    (tmp_path / "features.csv").write_text("\n".join([header, *lines]))
    first, second = (
        read_training_file(spark, str(tmp_path)).orderBy(F.desc(TARGET)).collect()
    )
    assert (first[TARGET], first.tenure, first.customer_id, first.event_time.hour) == (
        5.0,
        3,
        101,
        2,
    )
    assert (
        math.isnan(first.monetary)
        and second.monetary == math.inf
        and second[TARGET] is None
    )
    assert first.row_id != second.row_id


def test_readers_reject_missing_columns_wrong_formats_and_missing_paths(
    spark, tmp_path
):
    (tmp_path / "features.csv").write_text("CustomerID,recency\n1,2\n")
    with pytest.raises(MissingInputError, match=f"lacks {TARGET}"):
        read_training_file(spark, str(tmp_path / "features.csv"))
    with pytest.raises(MissingInputError, match="expected json or parquet"):
        read_requests(spark, str(tmp_path / "features.csv"))
    with pytest.raises(MissingInputError):
        read_requests(spark, str(tmp_path / "nowhere"))


def test_scores_are_written_as_json_lines_with_exchange_column_names(spark, out):
    scores_df = spark.sql("VALUES (101L, 500.5D), (102L, 150.25D)").toDF(
        "customer_id", "clv_prediction"
    )
    write_scores(scores_df, out)
    written_lines = sorted(
        line
        for path in Path(out).glob("part-*")
        for line in path.read_text().splitlines()
    )
    assert written_lines == [
        '{"CustomerID":101,"CLV_Prediction":500.5}',
        '{"CustomerID":102,"CLV_Prediction":150.25}',
    ]
    assert collect_sorted_tuples(read_scores(spark, out)) == collect_sorted_tuples(
        scores_df
    )


def test_scratch_output_and_checkpoints_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert new_run_dir(spark, "job").startswith(shared_dir)
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir.removeprefix("file:") in spark.sparkContext.getCheckpointDir()
