"""DuckDB reference queries for tests, giving the expected output of the deterministic training queries."""

from spendcast.features.sql import features_at, with_12m_spend
from spendcast.sql import (
    FEATURE_NAME_ROWS,
    FINITE_FEATURES,
    LABELLED_ROWS,
    unpivot_features_sql,
    latest_per_key_sql,
)

RAW_TRAINING_SET = f"""SELECT * EXCLUDE event_time FROM {with_12m_spend(features_at("['2024-07-01']"), "event_time")}"""

_SNAPSHOTS_AS_OF_CUTOFFS = """(
    FROM (SELECT *, unnest(['2024-04-01', '2024-07-01']::DATE[]) AS cutoff_date FROM feature_snapshots)
    WHERE event_time <= cutoff_date AND written_at <= cutoff_date)"""
_LATEST_AS_OF_CUTOFFS = f"""(
    SELECT cutoff_date, customer_id, write_id, {FINITE_FEATURES}
    FROM {latest_per_key_sql(_SNAPSHOTS_AS_OF_CUTOFFS, "cutoff_date, customer_id", "event_time DESC, write_id DESC")})"""

HISTORY_TRAINING_SET = f"FROM {with_12m_spend(_LATEST_AS_OF_CUTOFFS, 'cutoff_date')}"

SCALER_STATISTICS = f"""
    SELECT feature, count(value) AS value_count, count(row_id) - count(value) AS missing_count, avg(value) AS mean,
           if(min(value) = max(value), 0, stddev_pop(value)) AS std, if(std > 0, std, 1) AS scale
    FROM {FEATURE_NAME_ROWS} LEFT JOIN {unpivot_features_sql(LABELLED_ROWS)} USING (feature) GROUP BY feature"""
