"""DuckDB reference queries that define the expected results of the scoring queries in tests."""

from spendcast.features.sql import CUSTOMER_FEATURES
from spendcast.sql import (
    CURRENT_RECORDS,
    PRODUCTION_SCORES,
    READABLE_RECORDS,
    UNPIVOTED_RECORDS,
    REQUESTS,
    DEDUPLICATED_SNAPSHOTS,
    latest_per_key_sql,
    scored_rows_sql,
)

WEEKLY_SCORES = f"""
    SELECT line_id, customer_id, p AS clv_prediction, model_version, DATE '2025-07-06' AS run_date
    FROM {REQUESTS} JOIN {scored_rows_sql(READABLE_RECORDS, "customer_id")} USING (customer_id)"""

SKIPPED_REQUESTS = f"""
    SELECT line_id, customer_id,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN customer_id IS NULL THEN 'no_id'
                WHEN put_id IS NULL THEN 'no_record' ELSE 'bad_value' END AS reason, bad_feature
    FROM {REQUESTS} LEFT JOIN {CURRENT_RECORDS} USING (customer_id)
    LEFT JOIN (SELECT put_id, min(feature) AS bad_feature FROM {UNPIVOTED_RECORDS} WHERE value IS NULL GROUP BY ALL)
    USING (put_id)
    WHERE readable IS NOT TRUE"""

WAREHOUSE_SCORES = f"""
    SELECT run_date, customer_id, model_version, clv_prediction,
           run_date = max(run_date) OVER (PARTITION BY customer_id) AS is_current
    FROM {latest_per_key_sql(PRODUCTION_SCORES, "run_date, customer_id", "clv_prediction DESC, model_version DESC")}"""

BUYER_SCORES = f"""SELECT customer_id, p AS clv_prediction FROM {scored_rows_sql(f"({CUSTOMER_FEATURES})", "customer_id")}"""

VALUE_TRAJECTORIES = f"""
    SELECT customer_id, event_time, p AS clv_prediction, lag(event_time) OVER w AS previous_time,
           lag(p) OVER w AS previous_prediction
    FROM {scored_rows_sql(DEDUPLICATED_SNAPSHOTS, "write_id")} WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)"""

_LATEST_RUN = f"""(
    SELECT customer_id, max(clv_prediction) AS clv_prediction FROM {PRODUCTION_SCORES}
    WHERE run_date = (SELECT max(run_date) FROM {PRODUCTION_SCORES}) GROUP BY ALL)"""

RANKED_CUSTOMERS = f"""
    SELECT *, avg(list_position) OVER (PARTITION BY clv_prediction) AS average_rank,
           cume_dist() OVER (ORDER BY clv_prediction DESC) AS top_share
    FROM (SELECT *, row_number() OVER (ORDER BY clv_prediction DESC, customer_id) AS list_position
          FROM {_LATEST_RUN})"""

COUNTRY_LISTS = f"""
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY country ORDER BY clv_prediction DESC, customer_id) AS list_position,
           clv_prediction
    FROM {_LATEST_RUN} LEFT JOIN customer_profiles USING (customer_id)
    QUALIFY list_position <= ceil(count(*) OVER (PARTITION BY country) / 10)"""
