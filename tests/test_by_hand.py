"""Tests against hand-computed results on small inputs, to catch bugs shared by a query and its reference SQL."""

import math
from datetime import date

import pytest
from spendcast.evaluation.versions import (
    boosting_error_curve,
    mean_baseline_comparison,
    slice_performance,
)
from spendcast.features.cohorts import cohort_value_curves
from spendcast.features.restatement import late_row_restatement
from spendcast.features.windows import rolling_purchase_windows, tumbling_spend_windows
from spendcast.monitoring.fairness import fairness_by_run
from spendcast.monitoring.feature_drift import (
    feature_drift_by_snapshot,
    training_serving_skew,
)
from spendcast.monitoring.migration import score_decile_migration
from spendcast.monitoring.realized import (
    cumulative_gain_curve,
    lift_deciles,
    realized_error_monitor,
)
from spendcast.monitoring.triggers import retraining_triggers
from spendcast.quality.coverage import customer_source_coverage, feature_freshness_audit
from spendcast.quality.events import behavior_quality_report
from spendcast.quality.parity import feature_store_parity
from spendcast.quality.records import validate_feature_records
from spendcast.release.agreement import logged_shadow_comparison, top_segment_overlap
from spendcast.schemas import TABLE_SCHEMAS, TARGET
from spendcast.store.history import feature_validity_intervals
from tests.compare import collect_sorted_tuples
from tests.tables import (
    append_parquet_file,
    parse_ts,
    make_event,
    make_invoice_line,
    make_record,
    make_score_log,
    make_stump_model,
)

LAST_JUNE = date(2024, 6, 1)
JUNE_1 = date(2025, 6, 1)
JUNE_8 = date(2025, 6, 8)
JUNE_30 = date(2025, 6, 30)
# Population stability index (PSI) when a 50/50 split across two bins shifts entirely into one bin.
HALF_SHIFTED_PSI = 0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5)


@pytest.fixture
def shop(spark, tmp_path):
    """Return a function that runs a query on the given tables, with all other tables empty."""

    def run_query(query, **tables):
        for table in TABLE_SCHEMAS:
            append_parquet_file(
                tmp_path / f"{table}.parquet", table, tables.get(table, [])
            )
        return query(spark, str(tmp_path))

    return run_query


def assert_rows(df, *expected):
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert collect_sorted_tuples(df) == approx_rows


def make_profiles(*countries):
    return [
        {"customer_id": customer_id, "country": country}
        for customer_id, country in enumerate(countries, 1)
    ]


def make_request_rows(*customer_ids):
    return [
        {"line_id": line_id, "line": f'{{"CustomerID": {customer_id}}}'}
        for line_id, customer_id in enumerate(customer_ids)
    ]


def make_snapshot_row(write_id, customer_id, time, written_at=None, **features):
    timestamps = {
        "event_time": parse_ts(time),
        "written_at": parse_ts(written_at or time),
    }
    return {"write_id": write_id, "customer_id": customer_id, **timestamps, **features}


def make_training_rows(*pairs, time="2024-06-01", first_id=1):
    """Build training rows from (frequency, target) pairs."""
    return [
        {
            "row_id": row_id,
            "customer_id": row_id,
            "event_time": parse_ts(time),
            "frequency": frequency,
            TARGET: target,
        }
        for row_id, (frequency, target) in enumerate(pairs, first_id)
    ]


# Four customers scored a year ago, with realized spend of 60, 30, 0 and 10.
MATURED_LABEL_TABLES = {
    "prediction_log": make_score_log(LAST_JUNE, 40.0, 20.0, 20.0, 10.0),
    "invoice_lines": [
        make_invoice_line(1, 1, day="2024-06-01", price=60.0),
        make_invoice_line(2, 2, day="2025-05-31", price=30.0),
        make_invoice_line(3, 3, day="2025-06-01", price=99.0),
        make_invoice_line(4, 4, day="2024-09-01", price=15.0),
        make_invoice_line(5, 4, day="2024-09-02", price=-5.0),
    ],
}


def test_feature_store_parity(shop):
    snapshots = [
        make_snapshot_row(n, n, "2025-06-30", monetary=10.0) for n in (1, 2, 3, 4)
    ]
    records = [
        make_record(1, 1, monetary="10.004"),
        make_record(2, 2, monetary="12"),
        make_record(3, 3),
        make_record(4, 5),
    ]
    parity_df = shop(
        feature_store_parity, feature_snapshots=snapshots, feature_records=records
    )
    assert_rows(
        parity_df.filter("feature = 'monetary'"),
        (JUNE_30, "monetary", 3, 1, 1, 1, 1, 2.0),
    )


def test_retraining_triggers(shop):
    log = (
        make_score_log(LAST_JUNE, 1.0, 2.0)
        + make_score_log(JUNE_1, 2.0, 1.0)
        + make_score_log(JUNE_8, 2.0, 2.0)
    )
    assert_rows(
        shop(
            retraining_triggers,
            prediction_log=log,
            invoice_lines=[make_invoice_line(1, 2, price=1000.0)],
        ).drop("alert"),
        (LAST_JUNE, None, True, "decay", True),
        (JUNE_1, 0.0, None, "", False),
        (JUNE_8, HALF_SHIFTED_PSI, None, "drift", True),
    )


def test_fairness_ties_are_robust_to_floating_point_error(shop):
    log = make_score_log(JUNE_1, 0.1, 0.1, 0.1, 0.1) + make_score_log(
        JUNE_8, 0.2, 0.1, 0.2, 0.3
    )
    log += make_score_log(JUNE_30, 8.0, 5.0, 10.0, 15.0)
    fairness_df = shop(
        fairness_by_run,
        prediction_log=log,
        customer_profiles=make_profiles("DE", "UK", "UK", "UK"),
    )
    assert collect_sorted_tuples(fairness_df.drop("run_kind", "attribute")) == [
        (JUNE_1, 2, "DE", 0.1, "DE", 0.1, 1.0, True),
        (JUNE_8, 2, "DE", 0.2, "DE", 0.2, 1.0, True),
        (JUNE_30, 2, "UK", 10.0, "DE", 8.0, 0.8, False),
    ]


def test_event_quality(shop):
    events = [
        make_event(1, "2025-06-08 10:00"),
        make_event(1, "2025-06-08 10:00", arrived="2025-06-08 10:05"),
        make_event(1, "2025-06-07 10:00", arrived="2025-06-08 10:00"),
        make_event(2, "2025-06-07 09:59", session_id=" ", arrived="2025-06-08 10:00"),
        make_event(None, "2025-06-09", seconds=-1, kind="Search", arrived="2025-06-08"),
    ]
    report_df = shop(
        behavior_quality_report,
        behavior_events=events,
        customer_profiles=make_profiles("DE"),
    )
    failed_rules = "future late negative_duration no_customer no_session resent unknown_customer unknown_type".split()
    expected = [
        (JUNE_8, "no_timestamp", 5, 0, True),
        *((JUNE_8, rule, 5, 1, False) for rule in failed_rules),
    ]
    assert_rows(report_df, *sorted(expected))


def test_record_validation(shop):
    duplicate_entry_record = make_record(5, 1, recency="None")
    duplicate_entry_record["entries"] += make_record(5, 1, recency="1e1")["entries"]
    records = [
        make_record(1, 1, recency="2.5"),
        make_record(2, 1, recency="n/a"),
        make_record(3, 1),
        make_record(4, 1, Recency="1"),
        duplicate_entry_record,
    ]
    report_df = shop(validate_feature_records, feature_records=records)
    assert_rows(
        report_df.filter("feature = 'recency'"),
        (JUNE_30, "recency", 5, 2, 1, 1, 1, False),
    )


def test_source_coverage(shop):
    coverage_df = shop(
        customer_source_coverage,
        customer_profiles=make_profiles("DE", "DE"),
        invoice_lines=[
            make_invoice_line(1, 1),
            make_invoice_line(2, 1),
            make_invoice_line(3, 2),
            make_invoice_line(4, None),
        ],
        behavior_events=[make_event(3, "2025-06-01")],
        score_requests=make_request_rows(3, '"x"'),
    )
    assert_rows(
        coverage_df,
        (False, False, True, False, True, 1, 0, 1),
        (True, True, False, False, False, 2, 3, 0),
    )


def test_feature_freshness(shop):
    freshness_df = shop(
        feature_freshness_audit,
        score_requests=make_request_rows(1, 1, 2, 3),
        feature_records=[
            make_record(1, 1),
            make_record(2, 1, "2025-01-01"),
            make_record(3, 2),
            make_record(4, 4),
        ],
        invoice_lines=[
            make_invoice_line(1, 1, day="2025-06-30"),
            make_invoice_line(2, 2, day="2025-07-06"),
            make_invoice_line(3, 3),
        ],
    )
    assert_rows(freshness_df, (None, 1, 1), (6, 2, 1))


def test_tumbling_windows(shop):
    lines = [
        make_invoice_line(1, day="1970-01-30 23:59", price=0.1),
        make_invoice_line(2, day="1970-01-31", price=0.2),
    ]
    assert_rows(
        shop(tumbling_spend_windows, invoice_lines=lines),
        (1, 30, parse_ts("1970-01-01"), parse_ts("1970-01-31"), 1, 0.1),
        (1, 30, parse_ts("1970-01-31"), parse_ts("1970-03-02"), 1, 0.2),
        (1, 90, parse_ts("1970-01-01"), parse_ts("1970-04-01"), 1, 0.3),
    )


def test_rolling_windows(shop):
    lines = [
        make_invoice_line(1, 1, "A", "2025-01-01", 1.0),
        make_invoice_line(2, 1, "B", "2025-01-30", 2.0),
        make_invoice_line(3, 1, "B", "2025-01-31", 4.0),
    ]
    assert_rows(
        shop(rolling_purchase_windows, invoice_lines=lines),
        (1, date(2025, 1, 1), 1, 1.0, 1, 1.0),
        (1, date(2025, 1, 30), 2, 3.0, 2, 3.0),
        (1, date(2025, 1, 31), 1, 6.0, 2, 7.0),
    )


def test_late_row_restatement(shop):
    initial_lines = [make_invoice_line(1, 1), make_invoice_line(2, 2)]
    late_extract = {"extracted": "2025-02-02 01:00"}
    lines = [
        *initial_lines,
        make_invoice_line(1, 1, price=12.5, **late_extract),
        make_invoice_line(2, 2, **late_extract),
        make_invoice_line(3, 3, **late_extract),
    ]
    assert_rows(
        shop(late_row_restatement, invoice_lines=lines),
        (1, 1, 1, 10.0, 12.5),
        (3, 0, 1, 0.0, 10.0),
    )


def test_cohort_curves(shop):
    purchases = [
        (1, "2025-03-31", 10.0),
        (2, "2025-03-01", None),
        (1, "2025-05-02", -4.0),
        (3, "2025-06-30", 7.0),
    ]
    purchases += [(3, "1970-01-01", 1.0), (4, "2025-07-01", 1.0)]
    lines = [
        make_invoice_line(line_id, customer_id, day=day, price=price)
        for line_id, (customer_id, day, price) in enumerate(purchases)
    ]
    march = date(2025, 3, 1)
    assert_rows(
        shop(cohort_value_curves, invoice_lines=lines),
        (march, 0, 2, 2, 10.0, 5.0),
        (march, 1, 2, 0, 0.0, 5.0),
        (march, 2, 2, 1, -4.0, 3.0),
        (march, 3, 2, 0, 0.0, 3.0),
        (JUNE_1, 0, 1, 1, 7.0, 7.0),
    )


def test_validity_intervals(shop):
    months = [f"2025-0{month}-01" for month in (1, 2, 3, 3, 4)]
    rows = [
        make_snapshot_row(n, 1, months[n], tenure=n, frequency=frequency)
        for n, frequency in enumerate((1, 1, 1, 2, 1))
    ]
    assert_rows(
        shop(feature_validity_intervals, feature_snapshots=rows),
        (1, parse_ts("2025-01-01"), parse_ts("2025-03-01"), 0, 2),
        (1, parse_ts("2025-03-01"), parse_ts("2025-04-01"), 3, 1),
        (1, parse_ts("2025-04-01"), None, 4, 1),
    )


def test_mean_baseline(shop):
    rows = make_training_rows((1, 110.0), (9, 190.0)) + make_training_rows(
        (1, 100.0), (1, 200.0), time="2024-01-01", first_id=3
    )
    versions = [
        make_stump_model(1, "Production"),
        make_stump_model(2, "None", low=150.0, high=150.0),
    ]
    comparison_df = shop(
        mean_baseline_comparison, labelled_features=rows, model_versions=versions
    )
    assert_rows(
        comparison_df, (1, 2, 150.0, 40.0, 10.0, True), (2, 2, 150.0, 40.0, 40.0, False)
    )


def test_boosting_error_curve(shop):
    curve_df = shop(
        boosting_error_curve,
        labelled_features=make_training_rows((1, 70.0)),
        model_versions=[make_stump_model(1, "None")],
    )
    assert_rows(curve_df, (1, 0, 70.0, False), (1, 1, 30.0, True))


def test_slice_performance(shop):
    slices_df = shop(
        slice_performance,
        labelled_features=make_training_rows(
            (9, 300.0), (1, 0.0), (1, 100.0), (1, 5.0)
        ),
        customer_profiles=make_profiles("DE", "DE", "UK", None),
        model_versions=[
            make_stump_model(1, "Production"),
            make_stump_model(2, "Staging", low=200.0, high=100.0),
        ],
    )
    assert_rows(
        slices_df,
        (1, "country", "DE", 2, 100.0, 1.0, True),
        (1, "country", "UK", 1, 0.0, 1.0, None),
        (2, "country", "DE", 2, 200.0, 0.0, False),
        (2, "country", "UK", 1, 100.0, 1.0, None),
    )


def test_lift_deciles(shop):
    lift_df = shop(lift_deciles, **MATURED_LABEL_TABLES).drop("run_date")
    assert_rows(
        lift_df,
        (2, 1, 40.0, 60.0, 2.4),
        (6, 2, 20.0, 15.0, 0.6),
        (9, 1, 10.0, 10.0, 0.4),
    )


def test_gain_curve(shop):
    curve_df = shop(cumulative_gain_curve, **MATURED_LABEL_TABLES)
    assert_rows(
        curve_df,
        (10.0, 4, 100.0, 1.0, 1.0),
        (20.0, 3, 90.0, 0.75, 0.9),
        (40.0, 1, 60.0, 0.25, 0.6),
    )


def test_realized_error(shop):
    gini = 2 * (60 * 4 + 30 * 2.5 + 10 * 1) / (4 * 100) - 1
    errors_df = shop(realized_error_monitor, **MATURED_LABEL_TABLES)
    assert_rows(
        errors_df,
        (LAST_JUNE, "production", 1, 4, 22.5, 25.0, math.sqrt(900 / 4), gini, False),
    )


def test_feature_drift(shop):
    rows = [
        make_snapshot_row(1, 1, "2025-06-01", recency=1),
        make_snapshot_row(2, 2, "2025-06-01"),
        make_snapshot_row(3, 1, "2025-06-08"),
    ]
    drift_df = shop(feature_drift_by_snapshot, feature_snapshots=rows).filter(
        "feature IN ('recency', 'tenure')"
    )
    assert_rows(
        drift_df,
        (JUNE_8, "recency", 1, HALF_SHIFTED_PSI, "high"),
        (JUNE_8, "tenure", 1, 0.0, "none"),
    )


def test_training_serving_skew(shop):
    records = [
        make_record(1, 1, frequency="6"),
        make_record(2, 2),
        make_record(3, 3, frequency="99", tenure="None"),
    ]
    training_rows = make_training_rows((2, 0.0), (6, 0.0), (50, None))
    skew_df = shop(
        training_serving_skew, labelled_features=training_rows, feature_records=records
    )
    assert_rows(
        skew_df.filter("feature = 'frequency'"),
        ("frequency", 2, 2, 4.0, 3.0, -0.5, 1, 1),
    )


def test_decile_migration(shop):
    migration_df = shop(
        score_decile_migration,
        prediction_log=make_score_log(JUNE_1, 9.0, 1.0)
        + make_score_log(JUNE_8, None, 5.0, 2.0),
    )
    assert_rows(
        migration_df,
        *(
            (JUNE_8, from_decile, to_decile, JUNE_1, 1)
            for from_decile, to_decile in ((0, 8), (3, 0), (8, 3))
        ),
    )


def test_logged_shadow_comparison(shop):
    log = make_score_log(JUNE_1, 10.0, 20.0, 30.0, 20.0) + make_score_log(
        JUNE_1, 10.0, 32.0, 24.0, kind="shadow"
    )
    assert_rows(
        shop(logged_shadow_comparison, prediction_log=log),
        (JUNE_1, 20.0, 22.0, True, 3, 1, 0, 6.0, 0.5),
    )


def test_segment_overlap(shop):
    log = make_score_log(JUNE_1, 4.0, 3.0, 3.0, 1.0) + make_score_log(
        JUNE_1, 5.0, 8.0, 9.0, 6.0, kind="shadow"
    )
    overlap_df = shop(top_segment_overlap, prediction_log=log).filter(
        "top_percent >= 20"
    )
    assert_rows(
        overlap_df, (JUNE_1, 20, 1, 0, 0.0, 4.0, 9.0), (JUNE_1, 50, 2, 1, 0.5, 3.0, 8.0)
    )
