"""DuckDB batch reference queries for tests, giving each streaming job's expected output once all input is processed."""

from spendcast.features.sql import sessions
from spendcast.sql import (
    CUSTOMER_ID_FROM_JSON,
    LABELLED_ROWS,
    LATEST_SNAPSHOTS,
    unpivot_features_sql,
    drift_sql,
    json_object_sql,
    latest_per_key_sql,
    scored_rows_sql,
    spend_sql,
)


def _json_string_field_sql(field_name: str) -> str:
    return f"if(json_type(doc, '{field_name}') = 'VARCHAR', doc ->> '{field_name}', NULL) AS {field_name}"


_MESSAGES = rf"""(
    SELECT sequence_no, arrived_at, doc IS NOT NULL AS is_object, {CUSTOMER_ID_FROM_JSON} AS customer_id,
           {_json_string_field_sql("event_id")}, {_json_string_field_sql("session_id")}, {_json_string_field_sql("event_type")},
           if(regexp_full_match(doc ->> 'event_timestamp', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z'),
              try_cast(doc ->> 'event_timestamp' AS TIMESTAMP), NULL) AS event_timestamp,
           if(json_type(doc, 'session_duration_seconds') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'session_duration_seconds' AS BIGINT), NULL) AS session_duration_seconds
    FROM (SELECT *, {json_object_sql("payload")} AS doc FROM event_messages))"""

LANDED_MESSAGES = f"""
    SELECT sequence_no, arrived_at::DATE AS arrival_date, if(is_object, 'landed', 'rejected') AS status,
           * EXCLUDE (sequence_no, arrived_at, is_object)
    FROM {_MESSAGES}"""

MESSAGE_OUTCOMES = f"""
    SELECT sequence_no, event_id, event_timestamp,
           CASE WHEN NOT is_object THEN 'rejected'
                WHEN arrived_at > event_timestamp + INTERVAL 24 HOUR THEN 'late'
                WHEN event_id IS NOT NULL AND event_timestamp IS NOT NULL AND row_number()
                     OVER (PARTITION BY event_id, event_timestamp ORDER BY arrived_at, sequence_no) > 1 THEN 'resend'
                ELSE 'kept' END AS status
    FROM {_MESSAGES}"""

_ON_TIME_EVENTS = """(
    FROM behavior_events
    WHERE customer_id IS NOT NULL AND arrived_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR)"""

DAILY_BEHAVIOR = f"""
    SELECT customer_id, event_timestamp::DATE AS event_date, count(*) AS event_count,
           count(DISTINCT session_id) AS session_count,
           coalesce(avg(session_duration_seconds), 0) AS avg_session_duration,
           count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count
    FROM {_ON_TIME_EVENTS} GROUP BY ALL"""

ON_TIME_SESSIONS = f"SELECT * EXCLUDE session_no FROM {sessions(_ON_TIME_EVENTS)}"

LIFETIME_PURCHASES = f"""
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           date_diff('day', first_purchase, last_purchase) AS recency, count(DISTINCT invoice_no) AS frequency,
           {spend_sql()} AS total_spend, if(frequency = 0, 0, total_spend / frequency) AS monetary
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date <= extracted_at GROUP BY customer_id"""

ONLINE_RECORDS = f"""
    SELECT customer_id, put_id, event_time, len(entries)::INT AS entry_count,
           [e.value_as_string FOR e IN entries IF e.feature_name = 'frequency'][-1] AS frequency_text,
           [e.value_as_string FOR e IN entries IF e.feature_name = 'monetary'][-1] AS monetary_text, history_count
    FROM {latest_per_key_sql("feature_records", "customer_id", "event_time DESC, put_id DESC")}
    JOIN (SELECT customer_id, count(*) AS history_count FROM feature_records GROUP BY ALL) USING (customer_id)"""

CURRENT_SCORES = f"""
    SELECT customer_id, write_id, event_time, model_version, p AS clv_prediction
    FROM {scored_rows_sql(LATEST_SNAPSHOTS, "write_id")}"""

_TRAINING_VALUES = (
    f"(SELECT feature AS series, value FROM {unpivot_features_sql(LABELLED_ROWS)})"
)
_INCOMING_VALUES = f"(SELECT event_time::DATE AS day, feature AS series, value FROM {unpivot_features_sql('feature_snapshots')})"

DRIFT_ALERTS = f"""
    SELECT day AS event_date, series AS feature, row_count, psi, alert
    FROM {drift_sql(_TRAINING_VALUES, _INCOMING_VALUES)}"""
