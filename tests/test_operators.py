"""Test distributed operators against brute-force references on data with many ties, nulls and a hot key."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendcast.operators import skew
from spendcast.operators.metrics import approximate_gini, compute_prediction_metrics
from spendcast.operators.ranking import (
    compute_quantile_edges,
    with_positions,
    with_running_totals,
    with_tied_ranks,
)
from spendcast.operators.sessions import sessionize
from spendcast.operators.skew import (
    broadcast_if_small,
    detect_hot_keys,
    join_lookup,
    without_known_keys,
)
from spendcast.operators.timeline import Timeline
from spendcast.sources.tables import create_small_df
from tests import brute_force
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.tables import parse_ts

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    """Return 2,000 skewed rows where one key, one team and one score each cover about a third or more."""
    rng = random.Random(3)
    records = [
        {
            "id": row_id,
            "key": rng.choice([0, None, rng.randrange(1, 60)]),
            "team": rng.choice(["a", "a", "a", "b", None]) if row_id else "alone",
            "score": rng.choice([5.0, rng.randrange(-40, 40) / 2, rng.random()]),
            "amount": rng.randrange(-5, 50),
            "time": parse_ts("2025-01-01") + timedelta(minutes=rng.randrange(600)),
        }
        for row_id in range(2000)
    ]
    schema = "id bigint, key bigint, team string, score double, amount bigint, time timestamp_ntz"
    return create_small_df(spark, records, schema).repartition(5)


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_positions_ranks_and_running_totals_match_window_functions(rows, groups):
    order_by = [F.desc("score"), "id"]
    group_window = Window.partitionBy(*groups)
    ordered_window = Window.partitionBy(*groups).orderBy(*order_by)
    tie_window = Window.partitionBy(*groups, "score")
    numbered_df = rows.select(
        "*",
        F.row_number().over(ordered_window).alias("place"),
        F.count("*").over(group_window),
    )
    assert collect_sorted_tuples(
        with_positions(rows, groups, order_by)
    ) == collect_sorted_tuples(numbered_df)

    ranked_df = with_tied_ranks(rows, groups, "score", "id")
    assert collect_sorted_tuples(
        ranked_df.select("id", "list_position", "average_rank", "last_position")
    ) == collect_sorted_tuples(
        numbered_df.select(
            "id",
            "place",
            F.avg("place").over(tie_window),
            F.max("place").over(tie_window),
        )
    )
    assert collect_sorted_tuples(
        with_running_totals(rows, groups, order_by, paid="amount")
    ) == collect_sorted_tuples(
        rows.select(
            "*",
            F.sum("amount").over(ordered_window),
            F.sum("amount").over(group_window),
        )
    )


def test_quantile_edges_are_exact(rows):
    for team, edges in compute_quantile_edges(rows, ["team"], "score", 10).collect():
        scores = sorted(
            score
            for (score,) in rows.filter(F.col("team").eqNullSafe(team))
            .select("score")
            .collect()
        )
        assert edges == [
            scores[math.ceil(k * len(scores) / 10) - 1] for k in range(1, 10)
        ]


@pytest.mark.parametrize(
    ("actuals", "predictions", "rmse", "gini"),
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], math.sqrt(0.158125), 0.5),
        ([1, 2, 3, 3], [2.25] * 4, math.sqrt(0.6875), 0.25),
        ([7], [3], 4, 1),
        ([0.1, 0.2, -0.3], [0.1, 0.2, -0.3], 0, 0),
    ],
)
def test_rmse_and_gini_match_known_values(spark, actuals, predictions, rmse, gini):
    records = ({"y": y, "p": p} for y, p in zip(actuals, predictions, strict=True))
    scored_df = create_small_df(spark, records, "y double, p double")
    metrics = compute_prediction_metrics(scored_df, [], "y", "p").first()
    assert (metrics.rmse, metrics.gini) == pytest.approx((rmse, gini))


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_approximate_gini_is_within_error_bound(rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    with_outliers_df = rows.withColumn(
        "amount", F.when(F.col("id") % 400 == 1, 10**6).otherwise(F.col("amount"))
    )
    estimates = approximate_gini(
        with_outliers_df, ["team"], "amount", "score"
    ).collect()
    all_rows = with_outliers_df.collect()
    assert len(estimates) == 4
    for estimate in estimates:
        team_rows = [row for row in all_rows if row.team == estimate.team]
        amounts = [row.amount for row in team_rows]
        scores = [row.score for row in team_rows]
        error_bound = 0.003 * sum(map(abs, amounts)) / abs(sum(amounts))
        assert estimate.gini == pytest.approx(
            brute_force.gini(amounts, scores), abs=error_bound
        )


@pytest.mark.parametrize("hot", [[], [0], list(range(60))])
def test_timeline_previous_and_next_match_window_functions_for_any_hot_keys(rows, hot):
    timeline = Timeline("key", hot)
    order_by = ["time", "id"]
    value = F.when(F.col("amount") > 45, F.col("id"))
    actual_df = timeline.with_next(
        timeline.with_previous(rows, order_by, "before", value),
        order_by,
        "after",
        value,
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    previous_value = F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first(value, ignorenulls=True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    assert collect_sorted_tuples(
        actual_df.select("id", "before", "after")
    ) == collect_sorted_tuples(rows.select("id", previous_value, next_value))


@pytest.mark.parametrize("hot", [[], [0], list(range(60))])
def test_timeline_positions_match_window_functions(rows, hot):
    def compute_positions(timeline, df):
        return timeline.with_positions(df, ["time", "id"]).select(
            "id", "list_position", "group_size"
        )

    timeline = Timeline("key", hot)
    key_window = Window.partitionBy("key")
    expected = collect_sorted_tuples(
        rows.select(
            "id",
            F.row_number().over(key_window.orderBy("time", "id")),
            F.count("*").over(key_window),
        )
    )
    assert collect_sorted_tuples(compute_positions(timeline, rows)) == expected
    assert (
        collect_sorted_tuples(timeline.in_one_shuffle(rows, compute_positions))
        == expected
    )


@pytest.mark.parametrize("hot", [[], [0]])
def test_as_of_join_takes_all_columns_from_latest_version(rows, hot):
    probes_df = rows.select("id", "key", "time").dropna()
    versions_df = (
        rows.filter("id % 9 = 0")
        .groupBy("key", F.col("time").alias("since"))
        .agg(F.max("team").alias("team"))
    )
    history = versions_df.collect()

    def get_expected_row(probe):
        candidates = [
            (version.since, version.team)
            for version in history
            if version.key == probe.key and version.since <= probe.time
        ]
        return (*probe, *max(candidates, default=(None, None)))

    joined_df = Timeline("key", hot).join_as_of(probes_df, "time", versions_df, "since")
    assert collect_sorted_tuples(joined_df) == sorted(
        map(get_expected_row, probes_df.collect())
    )


def test_session_continues_when_inactivity_equals_gap_threshold(spark):
    times = [
        "2025-01-01 23:40",
        "2025-01-02 00:10",
        "2025-01-02 00:10",
        "2025-01-02 00:40:00.000001",
    ]
    events_df = create_small_df(
        spark,
        ({"key": 1, "time": parse_ts(time)} for time in times),
        "key int, time timestamp_ntz",
    )
    assert collect_sorted_tuples(
        sessionize(
            events_df, "key", "time", timedelta(minutes=30), events_in_it=F.lit(True)
        )
    ) == [
        (1, parse_ts(times[0]), parse_ts(times[1]), 1, 3),
        (1, parse_ts(times[3]), parse_ts(times[3]), 2, 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, rows, monkeypatch, no_broadcasts, how
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS found")
    joined_df = join_lookup(rows, lookup_df, "key", "id", how)
    assert detect_hot_keys(rows, "key") == [0]
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup_df, "key", how)
    )
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, rows, monkeypatch, no_broadcasts
):
    team_counts_df = rows.groupBy("team").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        rows.join(broadcast_if_small(team_counts_df), "team")
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    assert "BroadcastHashJoin" not in get_physical_plan(
        rows.join(broadcast_if_small(team_counts_df), "team")
    )
    assert collect_sorted_tuples(
        without_known_keys(spark.range(1998, 2002), rows, ["id"])
    ) == [(2000,), (2001,)]
