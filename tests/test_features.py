"""Tests for feature values against hand-computed results, and for rerunning and resuming the feature jobs."""

import re
from datetime import date, timedelta

import pytest

from spendcast.errors import CheckFailedError
from spendcast.features.backfill import run_backfill
from spendcast.features.incremental import NightlyRefresh
from spendcast.features.purchases import compute_purchase_features
from spendcast.operators import skew
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.stops import SimulatedCrash, list_data_files, crash_after_calls
from tests.tables import (
    append_parquet_file,
    parse_ts,
    make_event,
    make_df,
    make_invoice_line,
)

AS_OF = parse_ts("2025-07-01")


def days_ago(days):
    return AS_OF - timedelta(days)


INVOICE_LINES = [
    make_invoice_line(1, 1, "A1", days_ago(100), 10.0),
    make_invoice_line(2, 1, "A2", days_ago(50), 20.0),
    make_invoice_line(3, 2, "B1", days_ago(30), 50.0),
    make_invoice_line(4, 1, "A3", days_ago(10), 30.0),
    make_invoice_line(5, 3, None, days_ago(1), 5.0),
    make_invoice_line(6, 4, "D1", days_ago(0), 99.0),
    make_invoice_line(7, None, "G1", days_ago(3), 99.0),
]
EVENTS = [
    make_event(1, "2025-06-26", seconds=120, kind="add_to_cart"),
    make_event(1, "2025-07-01"),
    make_event(9, "2025-06-16"),
]


@pytest.fixture
def sources(spark, tmp_path):
    return {
        "invoices": append_parquet_file(
            tmp_path / "lines", "invoice_lines", INVOICE_LINES
        ),
        "events": append_parquet_file(tmp_path / "events", "behavior_events", EVENTS),
    }


def test_invoice_spanning_window_boundary_counts_once_and_sums_in_window_lines(spark):
    lines_df = make_df(
        spark,
        "invoice_lines",
        [
            make_invoice_line(1, day=days_ago(31), price=1.0),
            make_invoice_line(2, day=days_ago(30)),
            make_invoice_line(3, day=days_ago(29)),
        ],
    )
    features = compute_purchase_features(lines_df, AS_OF).first()
    assert (
        features.frequency,
        features.purchase_count_30d,
        features.total_spend_30d,
    ) == (1, 1, 20.0)


def test_backfill_adds_missing_months_and_reruns_only_requested_months(
    spark, sources, out
):
    may = date(2025, 5, 1)
    june = date(2025, 6, 1)
    july = date(2025, 7, 1)
    run_backfill(spark, **sources, store=out, first_month=june, last_month=june)
    june_files = list_data_files(out)
    history = collect_sorted_tuples(
        run_backfill(spark, **sources, store=out, first_month=may, last_month=july)
    )
    all_files = list_data_files(out)
    assert june_files < all_files and len(history) == 5

    run_backfill(
        spark, **sources, store=out, first_month=june, last_month=june, rerun=True
    )
    assert all_files - list_data_files(out) == june_files
    assert (
        collect_sorted_tuples(
            run_backfill(spark, **sources, store=out, first_month=may, last_month=july)
        )
        == history
    )


def test_nightly_refresh_is_incremental_and_recovers_from_crash(spark, out):
    initial_lines = [
        make_invoice_line(1, day=days_ago(400), extracted="2025-07-01 01:00"),
        make_invoice_line(2, 2, day=days_ago(0), extracted="2025-07-01 01:00"),
    ]
    late_lines = [
        make_invoice_line(3, day=days_ago(399), extracted="2025-07-02 01:00"),
        make_invoice_line(4, 1, "A2", days_ago(5), extracted="2025-07-02 01:00"),
    ]
    job = NightlyRefresh(spark, out)
    run_date = date(2025, 7, 2)
    job.refresh(make_df(spark, "invoice_lines", initial_lines), date(2025, 7, 1))
    with crash_after_calls(NightlyRefresh, "_save_features"), pytest.raises(
        SimulatedCrash
    ):
        job.refresh(make_df(spark, "invoice_lines", late_lines), run_date)
    assert job.features().count() == 1

    for _ in range(2):
        job.refresh(make_df(spark, "invoice_lines", late_lines), run_date)
    refreshed_df = job.features().filter("event_time > '2025-07-01'").drop("event_time")
    assert collect_sorted_tuples(refreshed_df) == collect_sorted_tuples(
        compute_purchase_features(
            make_df(spark, "invoice_lines", initial_lines + late_lines), run_date
        )
    )
    with pytest.raises(CheckFailedError, match="cannot go back"):
        job.refresh(make_df(spark, "invoice_lines", initial_lines), date(2025, 6, 30))


@pytest.mark.usefixtures("no_broadcasts")
def test_nightly_refresh_scans_only_matching_invoice_blocks_without_shuffling_them(
    spark, out, monkeypatch
):
    old_lines = [
        make_invoice_line(n, 1, f"A{n}00000", days_ago(9), extracted="2025-07-01 01:00")
        for n in range(5)
    ]
    new_lines = [
        make_invoice_line(
            10 + n, 1, f"A{n}0000{n}", days_ago(9), extracted="2025-07-02 01:00"
        )
        for n in range(2)
    ]
    lines_df = make_df(spark, "invoice_lines", old_lines + new_lines)
    job = NightlyRefresh(spark, out)
    lookup_dfs = []
    job.refresh(lines_df, date(2025, 7, 1))

    def spy_on_lookup(*args, original=skew.without_known_keys):
        lookup_dfs.append(original(*args))
        return lookup_dfs[-1]

    monkeypatch.setattr(skew, "without_known_keys", spy_on_lookup)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 60)
    job.refresh(lines_df, date(2025, 7, 2))
    assert collect_sorted_tuples(job.features().select("frequency")) == [(5,), (6,)]
    assert [len(lookup_df.inputFiles()) for lookup_df in lookup_dfs] == [1, 1]
    for lookup_df in lookup_dfs:
        assert re.search(
            r"BroadcastHashJoin LeftSemi.*\n(.*(Project|Filter).*\n)*.*Scan parquet",
            get_physical_plan(lookup_df),
        )
