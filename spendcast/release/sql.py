"""DuckDB reference queries that define the expected results of the deterministic release queries in tests."""

from spendcast.sql import (
    ACTIVE_CUSTOMERS,
    FEATURE_NAME_ROWS,
    LATEST_SNAPSHOTS,
    READABLE_RECORDS,
    REQUESTS,
    average_rank,
    unpivot_features_sql,
    scored_rows_sql,
    spend_sql,
    stage_version_sql,
)

_BY_PRODUCTION, _BY_STAGING, _BY_CANARY = (
    scored_rows_sql(READABLE_RECORDS, "customer_id", stage)
    for stage in ("Production", "Staging", "Ready-for-Canary")
)

SHADOW_OUTCOME = f"""
    SELECT {stage_version_sql("Production")} AS champion_version, {stage_version_sql("Staging")} AS challenger_version, *,
           abs(challenger_mean - champion_mean) / nullif(abs(champion_mean), 0) AS relative_diff,
           coalesce(relative_diff < 0.15, false) AS passed,
           if(passed, 'Ready-for-Canary', 'Staging') AS challenger_stage
    FROM (SELECT count(*) AS scored_lines, avg(a.p) AS champion_mean, avg(b.p) AS challenger_mean
          FROM {REQUESTS} JOIN {_BY_PRODUCTION} a USING (customer_id) JOIN {_BY_STAGING} b USING (customer_id))"""

# Scores for the A/B test's members. The group column is omitted because it is randomly assigned.
EXPERIMENT_SCORES = f"""
    SELECT customer_id, a.p AS champion_prediction, b.p AS challenger_prediction
    FROM {ACTIVE_CUSTOMERS}
    LEFT JOIN {_BY_PRODUCTION} a USING (customer_id) LEFT JOIN {_BY_CANARY} b USING (customer_id)"""

CAMPAIGN_LISTS = f"""
    SELECT segment, customer_id, row_number() OVER (PARTITION BY segment ORDER BY p DESC, customer_id) AS list_position,
           p AS clv_prediction
    FROM (SELECT 'control' AS segment, * FROM {_BY_PRODUCTION} UNION ALL SELECT 'canary', * FROM {_BY_CANARY})
    QUALIFY list_position <= count(*) OVER (PARTITION BY segment) // 5 // if(segment = 'canary', 20, 1)"""

OLD_AND_NEW_SCORES = f"""
    SELECT customer_id, a.model_version AS old_version, b.model_version AS new_version, a.p AS old_prediction,
           b.p AS new_prediction
    FROM {_BY_PRODUCTION} a JOIN {_BY_CANARY} b USING (customer_id)"""

_PIVOTED_SCORES = """(
    SELECT run_date, customer_id, max(clv_prediction) FILTER (run_kind = 'production') AS a,
           max(clv_prediction) FILTER (run_kind = 'shadow') AS b
    FROM prediction_log WHERE isfinite(clv_prediction) GROUP BY ALL)"""
_PAIRED_SCORES = f"(FROM {_PIVOTED_SCORES} WHERE a IS NOT NULL AND b IS NOT NULL)"

SHADOW_AGREEMENT = f"""
    WITH means AS (
        SELECT run_date, avg(clv_prediction) FILTER (run_kind = 'production') AS champion_mean,
               avg(clv_prediction) FILTER (run_kind = 'shadow') AS challenger_mean,
               abs(challenger_mean - champion_mean) < 0.15 * abs(champion_mean) AS passed
        FROM prediction_log WHERE isfinite(clv_prediction) GROUP BY run_date HAVING passed IS NOT NULL),
    coverage AS (
        SELECT run_date, count(a + b) AS paired, count(a) - paired AS champion_only,
               count(b) - paired AS challenger_only, avg(abs(a - b)) AS mean_abs_diff
        FROM {_PIVOTED_SCORES} GROUP BY run_date),
    ranks AS (
        SELECT run_date, nullif(corr(x, y), 'nan'::DOUBLE) AS rank_correlation
        FROM (SELECT run_date, {average_rank("a", "run_date")} AS x, {average_rank("b", "run_date")} AS y FROM {_PAIRED_SCORES})
        GROUP BY ALL)
    FROM means JOIN coverage USING (run_date) LEFT JOIN ranks USING (run_date)"""

SEGMENT_OVERLAP = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY a DESC, customer_id) AS x,
               row_number() OVER (PARTITION BY run_date ORDER BY b DESC, customer_id) AS y,
               count(*) OVER (PARTITION BY run_date) AS n
        FROM {_PAIRED_SCORES})
    SELECT run_date, top_percent, segment_size, count(*) FILTER (greatest(x, y) <= segment_size) AS shared,
           shared / segment_size AS overlap, min(a) FILTER (x <= segment_size) AS champion_cutoff,
           min(b) FILTER (y <= segment_size) AS challenger_cutoff
    FROM (SELECT *, (n * top_percent + 99) // 100 AS segment_size
          FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_percent FROM placed))
    GROUP BY run_date, top_percent, segment_size"""

_CONTROL = "FILTER (customer_id % 2 = 0)"
_TREATMENT = "FILTER (customer_id % 2 <> 0)"

GROUP_BALANCE = f"""
    SELECT feature, count(value) {_CONTROL} AS control_count, count(value) {_TREATMENT} AS treatment_count,
           avg(value) {_CONTROL} AS control_mean, avg(value) {_TREATMENT} AS treatment_mean,
           (treatment_mean - control_mean)
           / nullif(sqrt((var_samp(value) {_CONTROL} + var_samp(value) {_TREATMENT}) / 2), 0) AS standardized_diff
    FROM {FEATURE_NAME_ROWS}
    LEFT JOIN (FROM {unpivot_features_sql(LATEST_SNAPSHOTS)} JOIN {ACTIVE_CUSTOMERS} USING (customer_id)) USING (feature)
    GROUP BY feature"""

AB_TEST_READOUT = f"""
    WITH members AS (
        SELECT customer_id, {spend_sql("invoice_date >= '2025-06-01' AND invoice_date < '2025-07-01'")} AS spent
        FROM (SELECT DISTINCT customer_id FROM prediction_log WHERE run_kind = 'production' AND run_date = '2025-06-01')
        LEFT JOIN invoice_lines USING (customer_id) GROUP BY ALL)
    SELECT count(*) {_CONTROL} AS control_members, count(*) {_TREATMENT} AS treatment_members,
           count(if(spent > 0, 1, NULL)) {_CONTROL} AS control_buyers,
           count(if(spent > 0, 1, NULL)) {_TREATMENT} AS treatment_buyers,
           avg(spent) {_CONTROL} AS control_mean, avg(spent) {_TREATMENT} AS treatment_mean,
           treatment_mean - control_mean AS difference,
           sqrt(var_samp(spent) {_CONTROL} / control_members + var_samp(spent) {_TREATMENT} / treatment_members)
               AS standard_error
    FROM members"""
