"""DuckDB reference SQL for the evaluation queries, used to compute expected results in tests."""

from spendcast.schemas import FEATURES
from spendcast.sql import (
    LABELLED_ROWS,
    build_select_list,
    tree_leaves_sql,
    metrics_sql,
    predictions_sql,
    scored_rows_sql,
    profile_slices_sql,
    stage_version_sql,
)

_PRODUCTION_PREDICTIONS = scored_rows_sql(LABELLED_ROWS, "row_id")
_ALL_VERSION_PREDICTIONS = f"(FROM {LABELLED_ROWS} JOIN {predictions_sql(LABELLED_ROWS, 'row_id')} USING (row_id))"
_CASE_PASSED = "if(isfinite(expected_spend) AND isfinite(allowed_error), abs(p - expected_spend) <= allowed_error, NULL)"
_IMPACT_RATIO = (
    "if(max(mean_prediction) > 0, min(mean_prediction) / max(mean_prediction), NULL)"
)

REPORT_METRICS = f"""
    WITH judged AS MATERIALIZED {_PRODUCTION_PREDICTIONS},
    sliced AS {metrics_sql(profile_slices_sql("judged"), "attribute, slice")},
    overall AS (
        SELECT rmse, coalesce(gini, 0) AS gini, rmse / nullif(train_rmse, 0) AS overfitting_factor,
               coalesce(overfitting_factor > 1.2, false)::DOUBLE AS is_overfitting,
               (SELECT {_IMPACT_RATIO} FROM sliced WHERE attribute = 'country') AS disparate_impact_ratio,
               (SELECT count(*) FILTER (NOT {_CASE_PASSED})::DOUBLE FROM {scored_rows_sql("regression_cases", "case_id")})
                   AS bugs_reintroduced
        FROM model_versions LEFT JOIN {metrics_sql("judged", "model_version")} USING (model_version)
        WHERE model_version = {stage_version_sql("Production")})
    SELECT metric, '' AS slice, metric_value
    FROM (SELECT *, coalesce(disparate_impact_ratio > 0.8, false)::DOUBLE AS fairness_threshold_ok FROM overall)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
    UNION ALL SELECT 'gini_by_' || attribute, slice, gini FROM sliced
    UNION ALL SELECT 'critical_slice_ok', '', (gini > 0.25)::DOUBLE FROM sliced
              WHERE attribute = 'country' AND slice = 'DE'
"""

GATE_RESULTS = f"""
    WITH judged AS MATERIALIZED {_ALL_VERSION_PREDICTIONS},
    fairness AS (
        SELECT model_version, {_IMPACT_RATIO} AS impact_ratio
        FROM {metrics_sql(profile_slices_sql("judged"), "model_version, attribute, slice")} WHERE attribute = 'country' GROUP BY ALL)
    SELECT model_version, rmse, coalesce(gini, 0) AS gini, impact_ratio,
           rmse / nullif(train_rmse, 0) AS overfitting_factor,
           coalesce(overfitting_factor > 1.2, false) AS is_overfitting,
           concat_ws(',', if(rmse <= 250, NULL, 'rmse'), if(gini >= 0.3, NULL, 'gini'),
                     if(impact_ratio > 0.8, NULL, 'fairness')) AS failed_checks, failed_checks = '' AS passed
    FROM model_versions LEFT JOIN {metrics_sql("judged", "model_version")} USING (model_version)
    LEFT JOIN fairness USING (model_version)"""

SLICE_RESULTS = f"""
    WITH judged AS ({_PRODUCTION_PREDICTIONS} UNION ALL {scored_rows_sql(LABELLED_ROWS, "row_id", "Staging")})
    SELECT model_version, attribute, slice, n AS row_count, rmse, gini,
           if(attribute = 'country' AND slice = 'DE', gini > 0.25, NULL) AS critical_ok
    FROM {metrics_sql(profile_slices_sql("judged"), "model_version, attribute, slice")}"""

BASELINE_RESULTS = f"""
    WITH newest_time AS (SELECT max(event_time) FROM {LABELLED_ROWS}),
    versions AS (
        SELECT model_version,
               (SELECT avg(y) FROM {LABELLED_ROWS} WHERE (event_time = (FROM newest_time)) IS NOT TRUE) AS baseline_value
        FROM model_versions)
    SELECT model_version, count(y) AS test_rows, baseline_value, sqrt(avg((y - baseline_value) ** 2)) AS baseline_rmse,
           sqrt(avg((y - p) ** 2)) AS rmse, coalesce(rmse < baseline_rmse, false) AS beats_baseline
    FROM versions LEFT JOIN (FROM {_ALL_VERSION_PREDICTIONS} WHERE event_time = (FROM newest_time)) USING (model_version)
    GROUP BY model_version, baseline_value"""

ERROR_CURVES = f"""
    WITH reached AS MATERIALIZED {tree_leaves_sql(LABELLED_ROWS, "row_id")},
    staged AS (
        SELECT DISTINCT row_id, model_version, 0 AS tree_count, base_score AS p FROM reached
        UNION ALL
        SELECT row_id, model_version, tree + 1,
               base_score + sum(leaf) OVER (PARTITION BY row_id, model_version ORDER BY tree)
        FROM reached)
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY rmse, tree_count) = 1 AS is_best
    FROM (SELECT model_version, tree_count, sqrt(avg((y - p) ** 2)) AS rmse
          FROM staged JOIN {LABELLED_ROWS} USING (row_id) GROUP BY ALL)"""

CASE_RESULTS = f"""
    SELECT case_id, a.p AS champion_prediction, b.p AS challenger_prediction, a.ok AS champion_ok,
           b.ok AS challenger_ok, coalesce(a.ok AND NOT b.ok, false) AS reintroduced
    FROM (SELECT case_id, p, {_CASE_PASSED} AS ok FROM {scored_rows_sql("regression_cases", "case_id")}) a
    JOIN (SELECT case_id, p, {_CASE_PASSED} AS ok FROM {scored_rows_sql("regression_cases", "case_id", "Staging")}) b
    USING (case_id)"""

CALIBRATION_BINS = f"""
    SELECT len([k FOR k IN range(1, 10) IF k / 10 < score])::INT AS bin, count(*) AS row_count,
           avg((y > 0)::INT) AS prob_true, avg(score) AS prob_pred
    FROM (SELECT y, greatest(p, 0) / (greatest(p, 0) + 100) AS score FROM {_PRODUCTION_PREDICTIONS}) GROUP BY ALL"""

_WITH_ONE_FEATURE_ZEROED = f"""(
    SELECT row_id || lost AS variant_id, row_id, lost, {build_select_list("if(lost = '{0}', 0, {0}) AS {0}")}
    FROM (SELECT *, unnest({list(FEATURES)}) AS lost FROM {LABELLED_ROWS}))"""

MISSING_FEATURE_IMPACT = f"""
    SELECT lost AS feature, sqrt(avg((y - v.p) ** 2)) AS rmse, sqrt(avg((y - o.p) ** 2)) AS original_rmse,
           avg(v.p) AS mean_prediction, count(*) FILTER (abs(v.p - o.p) > 0.000001) AS changed_rows
    FROM {scored_rows_sql(_WITH_ONE_FEATURE_ZEROED, "variant_id")} v JOIN {_PRODUCTION_PREDICTIONS} o USING (row_id) GROUP BY ALL"""
