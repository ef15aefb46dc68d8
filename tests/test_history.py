"""Tests for feature history validity intervals: duplicate rows, missing values and shuffle counts."""

from datetime import timedelta

import pytest

from spendcast.operators.timeline import Timeline
from spendcast.sources.tables import read_table
from spendcast.store import history
from tests.compare import (
    get_physical_plan,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)
from tests.tables import append_parquet_file, parse_ts, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def day(offset):
    return None if offset is None else parse_ts("2025-01-01") + timedelta(offset)


def make_snapshot_row(write_id, customer_id, day_offset, monetary):
    keys = {
        "write_id": write_id,
        "customer_id": customer_id,
        "event_time": day(day_offset),
    }
    return keys | {"tenure": write_id, "monetary": monetary}


def build_history_periods(snapshots_df, monkeypatch, hot_keys):
    monkeypatch.setattr(
        history, "customer_timeline", lambda _: Timeline("customer_id", hot_keys)
    )
    intervals_df = history.build_validity_intervals(snapshots_df)
    return intervals_df.select(
        "customer_id",
        "valid_from",
        "valid_to",
        "write_id",
        "snapshot_count",
        "tenure",
        "monetary",
    )


@pytest.mark.parametrize("hot", [[], [1], [1, 2]])
def test_interval_takes_values_from_first_deduplicated_row(spark, monkeypatch, hot):
    rewritten_rows = [
        make_snapshot_row(1, 1, 1, 5.0),
        make_snapshot_row(2, 1, 2, 9.0),
        make_snapshot_row(3, 1, 2, 5.0),
        make_snapshot_row(3, 1, 2, 5.0),
    ]
    missing_value_rows = [
        make_snapshot_row(4, 1, 3, float("nan")),
        make_snapshot_row(5, 1, 4, None),
        make_snapshot_row(6, 1, 5, float("inf")),
    ]
    rows = [
        *rewritten_rows,
        *missing_value_rows,
        make_snapshot_row(7, 1, 9, 5.0),
        make_snapshot_row(8, 2, 1, None),
        make_snapshot_row(9, 2, 9, None),
    ]
    assert collect_sorted_tuples(
        build_history_periods(
            make_df(spark, "feature_snapshots", rows), monkeypatch, hot
        )
    ) == [
        (1, day(1), day(3), 1, 2, 1, 5.0),
        (1, day(3), day(9), 4, 3, 4, None),
        (1, day(9), None, 7, 1, 7, 5.0),
        (2, day(1), None, 8, 2, 8, None),
    ]


@pytest.mark.parametrize("hot", [[], [1, 2, 3]])
def test_null_customer_ids_share_history_and_null_event_times_are_only_counted(
    spark, monkeypatch, hot
):
    rows = [
        make_snapshot_row(1, 1, None, 5.0),
        make_snapshot_row(2, 1, 1, 5.0),
        make_snapshot_row(3, 1, 2, 5.0),
        make_snapshot_row(4, 1, 3, 6.0),
    ]
    rows += [
        make_snapshot_row(5, 2, None, 5.0),
        make_snapshot_row(6, 2, 1, 6.0),
        make_snapshot_row(7, 3, None, 5.0),
    ]
    rows += [make_snapshot_row(8, None, 1, 5.0), make_snapshot_row(9, None, 2, 5.0)]
    assert collect_sorted_tuples(
        build_history_periods(
            make_df(spark, "feature_snapshots", rows), monkeypatch, hot
        )
    ) == [
        (None, day(1), None, 8, 2, 8, 5.0),
        (1, day(1), day(3), 2, 3, 2, 5.0),
        (1, day(3), None, 4, 1, 4, 6.0),
        (2, None, day(1), None, 1, None, None),
        (2, day(1), None, 6, 1, 6, 6.0),
        (3, None, None, None, 1, None, None),
    ]


@pytest.mark.parametrize("hot", [[], [-1, -2]])
def test_regular_keys_shuffle_once_and_hot_keys_are_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch, hot
):
    rows = [make_snapshot_row(n, n % 100, n // 100, float(n)) for n in range(300)]
    rows += [
        make_snapshot_row(-n, customer_id, 0, 5.0)
        for n, customer_id in enumerate(hot * 200, 1)
    ]
    snapshots_df = read_table(
        spark,
        append_parquet_file(tmp_path, "feature_snapshots", rows),
        "feature_snapshots",
    )
    intervals_df = build_history_periods(snapshots_df, monkeypatch, hot)
    assert get_physical_plan(intervals_df).count(") Scan parquet") == 1
    assert [
        count for count in get_shuffle_row_counts(intervals_df) if count > 2 * len(hot)
    ] == [300]
    assert intervals_df.count() == 300 + len(hot)
