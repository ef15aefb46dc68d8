"""Tests for shadow testing, A/B testing, canary lists and promotion, including their effects on the registry."""

import math
from datetime import date
from pathlib import Path

import pytest

from spendcast.errors import MissingInputError
from spendcast.model.registry import Registry, copy_registry
from spendcast.release import promotion, sql
from spendcast.release.experiment import (
    ab_test_setup,
    run_ab_balance,
    run_ab_readout,
    run_ab_setup,
)
from spendcast.release.promotion import run_promotion
from spendcast.sources.exchange import read_scores
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.stops import SimulatedCrash, list_data_files, crash_after_calls
from tests.tables import (
    append_parquet_file,
    parse_ts,
    make_invoice_line,
    make_record,
    make_stump_model,
)


@pytest.fixture
def store(spark, tmp_path):
    """Write feature records for customers 0 to 59, giving every tenth customer a high purchase frequency."""
    records = [
        make_record(
            customer_id, customer_id, frequency="9" if customer_id % 10 == 0 else "1"
        )
        for customer_id in range(60)
    ]
    return append_parquet_file(tmp_path / "records", "feature_records", records)


def make_registry(spark, tmp_path, *versions):
    export_path = append_parquet_file(tmp_path / "export", "model_versions", versions)
    return copy_registry(spark, source=export_path, target=str(tmp_path / "registry"))


def collect_ab_groups(assignments_df):
    return dict(assignments_df.select("customer_id", "ab_group").collect())


def write_requests_file(tmp_path, *customer_ids):
    path = tmp_path / "active.jsonl"
    path.write_text(
        "".join(f'{{"CustomerID": {customer_id}}}\n' for customer_id in customer_ids)
    )
    return str(path)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_ab_setup_splits_active_customers_evenly_and_scores_with_both_models(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assignments_df = ab_test_setup(spark, data_dir)
    assert_matches_sql(assignments_df.drop("ab_group"), data_dir, sql.EXPERIMENT_SCORES)
    groups = collect_ab_groups(assignments_df)
    customer_ids = sorted(groups)
    for subset in (
        customer_ids,
        customer_ids[: len(customer_ids) // 2],
        [customer_id for customer_id in customer_ids if customer_id % 2 == 0],
    ):
        control_count = sum(groups[customer_id] == "control" for customer_id in subset)
        assert abs(control_count - len(subset) / 2) <= 2 * math.sqrt(len(subset))


def test_ab_experiment_end_to_end(spark, tmp_path, store, out):
    registry_path = make_registry(
        spark, tmp_path, make_stump_model(1, "Production"), make_stump_model(2, "None")
    )
    options = {
        "store": store,
        "registry": registry_path,
        "output": out,
        "run_id": "../june 06:00",
        "challenger_version": 2,
    }
    initial_groups = collect_ab_groups(
        run_ab_setup(
            spark, requests=write_requests_file(tmp_path, *range(70)), **options
        )
    )
    subset_df = run_ab_setup(
        spark, requests=write_requests_file(tmp_path, *range(40, 0, -1), 7), **options
    )
    assert collect_ab_groups(subset_df) == {
        customer_id: initial_groups[customer_id] for customer_id in range(1, 41)
    }
    assignments_path = f"{out}/run_id=..%2Fjune%2006%3A00/assignments"
    assert all(
        path.read_text().startswith("CustomerID,group\n")
        for path in list_data_files(assignments_path)
    )

    treatment_ids = [
        customer_id
        for customer_id in range(1, 41)
        if initial_groups[customer_id] == "treatment"
    ]
    invoices_path = append_parquet_file(
        tmp_path / "lines",
        "invoice_lines",
        [make_invoice_line(n, n, day="2025-06-02") for n in treatment_ids],
    )
    result = run_ab_readout(
        spark,
        assignments=assignments_path,
        invoices=invoices_path,
        start=date(2025, 6, 1),
    ).first()
    assert tuple(result) == (
        40 - len(treatment_ids),
        len(treatment_ids),
        0,
        len(treatment_ids),
        0.0,
        10.0,
        10.0,
        0.0,
    )

    zero_variance_records = [
        {
            "write_id": n,
            "customer_id": n,
            "event_time": parse_ts("2025-05-01"),
            "monetary": 0.1,
        }
        for n in range(70)
    ]
    snapshots_path = append_parquet_file(
        tmp_path / "history", "feature_snapshots", zero_variance_records
    )
    balance_df = run_ab_balance(
        spark, assignments=assignments_path, snapshots=snapshots_path
    ).filter("feature = 'monetary'")
    assert collect_sorted_tuples(
        balance_df.select("treatment_count", "standardized_diff")
    ) == [(len(treatment_ids), None)]


def test_promotion_requires_existing_version_and_archives_idempotently(
    spark, tmp_path, store, out
):
    versions = (
        make_stump_model(1, "Production"),
        make_stump_model(2, "Production"),
        make_stump_model(3, "Staging", low=7.0),
    )
    registry_path = make_registry(spark, tmp_path, *versions)
    files_before = list_data_files(registry_path)
    for missing_version in (None, 9):
        with pytest.raises(MissingInputError):
            run_promotion(
                spark,
                registry=registry_path,
                store=store,
                output=out,
                version=missing_version,
            )
    assert list_data_files(registry_path) == files_before and not Path(out).exists()

    run_promotion(spark, registry=registry_path, store=store, output=out, version=3)
    files_after = list_data_files(registry_path)
    run_promotion(spark, registry=registry_path, store=store, output=out, version=3)
    assert (
        len(files_after - files_before) == 1
        and list_data_files(registry_path) == files_after
    )
    assert Registry.open(spark, registry_path).stages() == {
        1: "Archived",
        2: "Archived",
        3: "Production",
    }
    assert collect_sorted_tuples(read_scores(spark, f"{out}/scores"))[:2] == [
        (0, 200.0),
        (1, 7.0),
    ]


def test_promotion_succeeds_without_existing_production_model(
    spark, tmp_path, store, out
):
    registry_path = make_registry(spark, tmp_path, make_stump_model(1, "None"))
    scores_df = run_promotion(
        spark, registry=registry_path, store=store, output=out, version=1
    )
    assert collect_sorted_tuples(scores_df)[0] == (0, None, 1, None, 200.0)


@pytest.mark.parametrize("waiting", [[3], [2, 3]])
def test_promotion_retry_after_crash_promotes_same_version(
    spark, tmp_path, store, out, waiting
):
    candidates = (
        make_stump_model(version, "Ready-for-Canary", high=float(version))
        for version in waiting
    )
    options = {
        "registry": make_registry(
            spark, tmp_path, make_stump_model(1, "Production"), *candidates
        ),
        "store": store,
    }
    with crash_after_calls(promotion, "write_scores"), pytest.raises(SimulatedCrash):
        run_promotion(spark, **options, output=out)
    assert collect_sorted_tuples(run_promotion(spark, **options, output=out))[0] == (
        0,
        1,
        3,
        200.0,
        3.0,
    )
    expected_stages = dict.fromkeys(waiting, "Ready-for-Canary") | {
        1: "Archived",
        3: "Production",
    }
    assert Registry.open(spark, options["registry"]).stages() == expected_stages
