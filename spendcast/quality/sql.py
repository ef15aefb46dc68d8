"""DuckDB reference queries that define the expected results of the data quality reports in tests."""

from spendcast.schemas import INTEGER_FEATURES
from spendcast.sql import (
    ACTIVE_CUSTOMERS,
    UNPIVOTED_RECORDS,
    DEDUPLICATED_SNAPSHOTS,
    unpivot_features_sql,
    latest_per_key_sql,
)

EVENT_QUALITY = """
    WITH judged AS (
        SELECT arrived_at::DATE AS arrival_date,
               customer_id IS NULL AS no_customer,
               customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)
                   AS unknown_customer,
               coalesce(trim(session_id, ' ') = '', true) AS no_session,
               event_timestamp IS NULL AS no_timestamp,
               coalesce(event_timestamp > arrived_at, false) AS future,
               coalesce(arrived_at > event_timestamp + INTERVAL 24 HOUR, false) AS late,
               coalesce(session_duration_seconds < 0, false) AS negative_duration,
               coalesce(event_type NOT IN ('page_view', 'product_view', 'search', 'add_to_cart', 'remove_from_cart',
                                           'checkout'), true) AS unknown_type,
               row_number() OVER (PARTITION BY customer_id, session_id, event_timestamp, session_duration_seconds,
                                               event_type ORDER BY arrived_at) > 1 AS resent
        FROM behavior_events)
    SELECT arrival_date, rule, count(*) AS checked, count(*) FILTER (broken) AS failed, failed = 0 AS ok
    FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE arrival_date) INTO NAME rule VALUE broken) GROUP BY arrival_date, rule"""

RECORD_QUALITY = f"""
    SELECT event_time::DATE AS event_date, feature, count(*) AS record_count,
           count(*) FILTER (entry_count = 0) AS absent, count(*) FILTER (entry_count > 1) AS repeated,
           count(*) FILTER (value IS NULL) AS unreadable,
           count(*) FILTER (feature IN {INTEGER_FEATURES} AND value <> floor(value)) AS not_whole,
           unreadable + not_whole = 0 AS ok
    FROM {UNPIVOTED_RECORDS} GROUP BY event_date, feature"""

SOURCE_COVERAGE = f"""
    SELECT p IS NOT NULL AS has_profile, lines IS NOT NULL AS has_invoices, events IS NOT NULL AS has_events,
           r IS NOT NULL AS has_record, a IS NOT NULL AS is_requested, count(*) AS customer_count,
           coalesce(sum(lines), 0)::BIGINT AS invoice_line_count, coalesce(sum(events), 0)::BIGINT AS event_count
    FROM (SELECT customer_id, true AS p FROM customer_profiles)
    FULL JOIN (SELECT customer_id, count(*) AS lines FROM invoice_lines GROUP BY ALL) USING (customer_id)
    FULL JOIN (SELECT customer_id, count(*) AS events FROM behavior_events GROUP BY ALL) USING (customer_id)
    FULL JOIN (SELECT DISTINCT customer_id, true AS r FROM feature_records) USING (customer_id)
    FULL JOIN (SELECT customer_id, true AS a FROM {ACTIVE_CUSTOMERS}) USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY ALL"""

FEATURE_FRESHNESS = f"""
    SELECT date_diff('day', feature_time, TIMESTAMP '2025-07-06')::INT AS age_days, count(*) AS customer_count,
           count(*) FILTER (bought) AS bought_since
    FROM (SELECT feature_time,
                 EXISTS (FROM invoice_lines l WHERE l.customer_id = a.customer_id AND invoice_date < '2025-07-06'
                                                AND (feature_time IS NULL OR invoice_date >= feature_time)) AS bought
          FROM {ACTIVE_CUSTOMERS} a
          LEFT JOIN (SELECT customer_id, max(event_time) AS feature_time FROM feature_records GROUP BY ALL)
          USING (customer_id))
    GROUP BY ALL"""

STORE_PARITY = f"""
    WITH online AS (
        SELECT * REPLACE (if(entry_count = 0, NULL, value) AS value)
        FROM {latest_per_key_sql(UNPIVOTED_RECORDS, "customer_id, event_time, feature", "put_id DESC")})
    SELECT event_time::DATE AS event_date, feature, count(put_id) FILTER (write_id IS NOT NULL) AS paired,
           count(*) FILTER (put_id IS NULL) AS offline_only, count(*) FILTER (write_id IS NULL) AS online_only,
           count(put_id) FILTER (write_id IS NOT NULL AND (offline.value IS NULL) <> (online.value IS NULL))
               AS one_sided,
           count(*) FILTER (abs(offline.value - online.value) > 0.005) AS different,
           max(abs(offline.value - online.value)) AS largest_difference
    FROM {unpivot_features_sql(DEDUPLICATED_SNAPSHOTS)} offline FULL JOIN online USING (customer_id, event_time, feature) GROUP BY ALL"""
