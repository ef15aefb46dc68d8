"""DuckDB reference SQL that defines the expected results of the monitoring queries in tests."""

from spendcast.features.sql import with_12m_spend
from spendcast.sql import (
    FEATURE_NAME_ROWS,
    LABELLED_ROWS,
    PRODUCTION_SCORES,
    READABLE_RECORDS,
    UNPIVOTED_RECORDS,
    DEDUPLICATED_SNAPSHOTS,
    average_rank,
    unpivot_features_sql,
    drift_sql,
    metrics_sql,
    profile_slices_sql,
)

_FIRST_DAY_ROWS = "(FROM observed WHERE day = (SELECT min(day) FROM observed))"
_LATER_DAY_ROWS = "(FROM observed WHERE day > (SELECT min(day) FROM observed))"
_LAST_DAY_ROWS = "(FROM observed WHERE day = (SELECT max(day) FROM observed))"

PREDICTION_DRIFT = f"""
    WITH observed AS (SELECT run_date AS day, 'all' AS series, clv_prediction AS value FROM {PRODUCTION_SCORES})
    SELECT day AS run_date, (SELECT min(day) FROM observed) AS baseline_date, row_count, psi, alert
    FROM {drift_sql(_FIRST_DAY_ROWS, _LATER_DAY_ROWS)}"""

COUNTRY_DRIFT = f"""
    WITH observed AS (
        SELECT run_date AS day, country AS series, clv_prediction AS value
        FROM {PRODUCTION_SCORES} LEFT JOIN customer_profiles USING (customer_id))
    SELECT series AS country, baseline_count, row_count AS latest_count, psi, alert
    FROM {drift_sql(_FIRST_DAY_ROWS, _LAST_DAY_ROWS)}
    JOIN (SELECT series, count(*) AS baseline_count FROM {_FIRST_DAY_ROWS} GROUP BY ALL) USING (series)"""

FEATURE_DRIFT = f"""
    WITH observed AS (SELECT event_time::DATE AS day, feature AS series, value FROM {unpivot_features_sql(DEDUPLICATED_SNAPSHOTS)})
    SELECT day AS event_date, series AS feature, row_count, psi, alert FROM {drift_sql(_FIRST_DAY_ROWS, _LATER_DAY_ROWS)}"""

SERVING_SKEW = f"""
    WITH trained AS (
        SELECT feature, count(value) AS training_count, avg(value) AS training_mean, min(value) AS low,
               max(value) AS high, if(low = high, 1, stddev_pop(value)) AS scale
        FROM {FEATURE_NAME_ROWS} LEFT JOIN {unpivot_features_sql(LABELLED_ROWS)} USING (feature) GROUP BY feature)
    SELECT feature, training_count, count(value) AS serving_count, training_mean, avg(value) AS serving_mean,
           (serving_mean - training_mean) / scale AS shift, count(*) FILTER (entry_count = 0) AS defaulted,
           count(*) FILTER (value < low OR value > high) AS out_of_range
    FROM trained LEFT JOIN (FROM {UNPIVOTED_RECORDS} SEMI JOIN {READABLE_RECORDS} USING (put_id)) USING (feature)
    GROUP BY feature, training_count, training_mean, scale"""

RUN_FAIRNESS = f"""
    SELECT run_date, run_kind, attribute, count(*) AS group_count,
           first(slice ORDER BY mean DESC, slice) AS top_group, max(mean) AS top_mean,
           first(slice ORDER BY mean, slice) AS bottom_group, min(mean) AS bottom_mean,
           if(top_mean > 0, bottom_mean / top_mean, NULL) AS impact_ratio, coalesce(impact_ratio > 0.8, false) AS fair
    FROM (SELECT run_date, run_kind, attribute, slice,
                 if(count(DISTINCT clv_prediction) = 1, max(clv_prediction), favg(clv_prediction)) AS mean
          FROM {profile_slices_sql("prediction_log")} WHERE isfinite(clv_prediction) GROUP BY ALL)
    GROUP BY run_date, run_kind, attribute"""

_DECILE = f"""(
    floor(({average_rank("p", "run_date")} - 0.5) * 10 / count(*) OVER (PARTITION BY run_date)) + 1)::INT"""

DECILE_TRANSITIONS = f"""
    WITH placed AS (
        SELECT run_date, customer_id, {_DECILE} AS decile
        FROM (SELECT run_date, customer_id, max(clv_prediction) AS p FROM {PRODUCTION_SCORES} GROUP BY ALL)),
    runs AS (
        SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
        FROM (SELECT DISTINCT run_date FROM placed) QUALIFY previous_date IS NOT NULL)
    SELECT run_date, coalesce(a.decile, 0) AS from_decile, coalesce(b.decile, 0) AS to_decile, previous_date,
           count(*) AS customer_count
    FROM (SELECT runs.*, customer_id, decile FROM runs JOIN placed ON placed.run_date = previous_date) a
    FULL JOIN (FROM runs JOIN placed USING (run_date)) b USING (run_date, previous_date, customer_id)
    GROUP BY ALL"""


def _scores_with_actuals_sql(run_keys: str, condition: str = "true") -> str:
    max_scores_sql = f"""(
        SELECT {run_keys}, customer_id, max(clv_prediction) AS p FROM prediction_log
        WHERE isfinite(clv_prediction) AND run_date <= '2024-07-01' AND {condition} GROUP BY ALL)"""
    return with_12m_spend(max_scores_sql, "run_date", "y")


_PRODUCTION_SCORES_WITH_ACTUALS = _scores_with_actuals_sql(
    "run_date", "run_kind = 'production'"
)
_EXACT_SUM = "sum(y::DECIMAL(18, 2))"

DECILE_LIFT = f"""
    SELECT run_date, decile, count(*) AS customer_count, avg(p) AS mean_prediction, avg(y) AS mean_actual,
           avg(y) / nullif(max(run_mean), 0) AS lift
    FROM (SELECT *, {_DECILE} AS decile, avg(y::DECIMAL(18, 2)) OVER (PARTITION BY run_date) AS run_mean
          FROM {_PRODUCTION_SCORES_WITH_ACTUALS})
    GROUP BY ALL"""

GAIN_CURVE = f"""
    SELECT DISTINCT p AS threshold, count(*) OVER w AS customers_reached,
           ({_EXACT_SUM} OVER w)::DOUBLE AS spend_reached,
           customers_reached / count(*) OVER () AS customer_share,
           spend_reached / nullif({_EXACT_SUM} OVER (), 0) AS spend_share
    FROM (FROM {_PRODUCTION_SCORES_WITH_ACTUALS} QUALIFY run_date = max(run_date) OVER ()) WINDOW w AS (ORDER BY p DESC)"""

_RUN_VERSION_KEYS = "run_date, run_kind, model_version"

REALIZED_ERRORS = f"""
    SELECT * RENAME (n AS customer_count), rmse > 250 OR gini < 0.3 AS degraded
    FROM {metrics_sql(_scores_with_actuals_sql(_RUN_VERSION_KEYS), _RUN_VERSION_KEYS)}"""

RETRAINING_ALERTS = f"""
    SELECT run_date, psi, coalesce(drift.alert, 'none') AS alert, degraded,
           concat_ws(',', if(psi > 0.25, 'drift', NULL), if(degraded, 'decay', NULL)) AS reasons,
           reasons <> '' AS retrain
    FROM (SELECT DISTINCT run_date FROM {PRODUCTION_SCORES})
    LEFT JOIN ({PREDICTION_DRIFT}) drift USING (run_date)
    LEFT JOIN (SELECT run_date, bool_or(degraded) AS degraded FROM ({REALIZED_ERRORS})
               WHERE run_kind = 'production' GROUP BY ALL) USING (run_date)"""

# Exact reference values for the approximate queries.
EXACT_COUNTRY_GINI = f"""
    WITH located AS (
        FROM {_scores_with_actuals_sql("run_date, run_kind")} JOIN customer_profiles USING (customer_id) WHERE country IS NOT NULL)
    SELECT run_date, run_kind, country, n AS customer_count, total_spend, gini, magnitude
    FROM {metrics_sql("located", "run_date, run_kind, country")}
    NATURAL JOIN (SELECT run_date, run_kind, country, {_EXACT_SUM}::DOUBLE AS total_spend, sum(abs(y)) AS magnitude
                  FROM located GROUP BY ALL)"""

SORTED_FEATURE_VALUES = f"""
    SELECT event_time::DATE AS event_date, feature, list(value ORDER BY value) AS ordered
    FROM {unpivot_features_sql("feature_snapshots")} WHERE value IS NOT NULL GROUP BY ALL"""

EXACT_ROLLING_ACTIVITY = """
    SELECT event_date, width_days, count(*) AS event_count, count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT session_id) AS session_count
    FROM (SELECT DISTINCT event_timestamp::DATE AS event_date, unnest([30, 90]) AS width_days FROM behavior_events)
    JOIN behavior_events ON event_timestamp::DATE BETWEEN event_date - width_days + 1 AND event_date
    GROUP BY ALL"""
