"""DuckDB SQL reference implementations of the feature queries, used by the tests."""

from spendcast.sql import PRICE, latest_per_key_sql, spend_sql

_PURCHASES = (
    "(FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"
)


def purchase_features_at(event_times: str, predicate: str = "true") -> str:
    """Build SQL for the purchase features as of each of `event_times`, using the lines that match `predicate`."""
    window_aggs = ", ".join(
        f"""count(DISTINCT invoice_no) FILTER (invoice_date >= event_time - INTERVAL {days} DAY)
                AS purchase_count_{days}d,
            {spend_sql(f"invoice_date >= event_time - INTERVAL {days} DAY")} AS total_spend_{days}d"""
        for days in (30, 90)
    )
    return f"""(
        SELECT customer_id, event_time, date_diff('day', min(invoice_date), max(invoice_date)) AS recency,
               count(DISTINCT invoice_no) AS frequency, if(frequency = 0, 0, {spend_sql()} / frequency) AS monetary,
               date_diff('day', min(invoice_date), event_time) AS tenure, {window_aggs}
        FROM {_PURCHASES} JOIN (SELECT unnest({event_times}::TIMESTAMP[]) AS event_time) ON invoice_date < event_time
        WHERE {predicate} GROUP BY customer_id, event_time)"""


def features_at(event_times: str) -> str:
    """Build SQL for all eleven features as of each of `event_times`."""
    return f"""(
        SELECT buyers.*, count(DISTINCT session_id) AS total_sessions_90d,
               coalesce(avg(session_duration_seconds), 0) AS avg_session_duration_90d,
               count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count_90d
        FROM {purchase_features_at(event_times)} buyers
        LEFT JOIN behavior_events events ON events.customer_id = buyers.customer_id
             AND event_timestamp >= event_time - INTERVAL 90 DAY AND event_timestamp < event_time
        GROUP BY ALL)"""


def with_12m_spend(table: str, start: str, alias: str = "target_12m_spend") -> str:
    """Build SQL that adds the customer's spend in the twelve months from `start` to each distinct row of `table`."""
    return f"""(
        SELECT t.*, {spend_sql()} AS {alias} FROM {table} t
        LEFT JOIN invoice_lines l ON l.customer_id = t.customer_id
             AND invoice_date >= {start} AND invoice_date < {start} + INTERVAL 12 MONTH
        GROUP BY ALL)"""


def sessions(events_table: str) -> str:
    """Build SQL that sessionizes a table of events."""
    return f"""(
        SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, session_no,
               count(*) AS event_count, count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count
        FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY event_timestamp)::BIGINT AS session_no
              FROM (SELECT *, coalesce(event_timestamp > INTERVAL 30 MINUTE + lag(event_timestamp)
                                       OVER (PARTITION BY customer_id ORDER BY event_timestamp), true) AS opens
                    FROM {events_table} WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL))
        GROUP BY customer_id, session_no)"""


CUSTOMER_FEATURES = (
    f"""SELECT * EXCLUDE event_time, event_time FROM {features_at("['2025-07-01']")}"""
)

MONTHLY_FEATURES = f"""
    FROM {features_at("generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)")}"""

NIGHTLY_PURCHASE_FEATURES = "FROM " + purchase_features_at(
    "['2025-07-01', '2025-07-02', '2025-07-03']",
    "extracted_at <= event_time + INTERVAL 1 HOUR",
)

TUMBLING_SPEND = f"""
    SELECT customer_id, width_days, window_start, window_start + to_days(width_days) AS window_end,
           count(DISTINCT invoice_no) AS purchase_count, {spend_sql()} AS total_spend
    FROM (SELECT *, time_bucket(to_days(width_days), invoice_date, TIMESTAMP '1970-01-01') AS window_start
          FROM (SELECT *, unnest([30, 90]) AS width_days FROM {_PURCHASES}))
    GROUP BY ALL"""

TRAILING_SPEND = f"""
    SELECT days.customer_id, purchase_date,
           count(DISTINCT invoice_no) FILTER (invoice_date::DATE > purchase_date - 30) AS purchase_count_30d,
           {spend_sql("invoice_date::DATE > purchase_date - 30")} AS total_spend_30d,
           count(DISTINCT invoice_no) AS purchase_count_90d, {spend_sql()} AS total_spend_90d
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS purchase_date FROM {_PURCHASES}) days
    JOIN invoice_lines l ON l.customer_id = days.customer_id
         AND invoice_date::DATE BETWEEN purchase_date - 89 AND purchase_date
    GROUP BY ALL"""

_BUYERS_AT_CUTOFFS = f"""(
    SELECT DISTINCT cutoff_date, customer_id
    FROM (SELECT *, unnest(['2023-07-01', '2024-01-01', '2024-07-01', '2025-01-01']::DATE[]) AS cutoff_date
          FROM {_PURCHASES})
    WHERE invoice_date < cutoff_date)"""

SPEND_LABELS = f"""
    SELECT cutoff_date, customer_id, if(cutoff_date <= '2024-07-01', spent, NULL) AS target_12m_spend
    FROM {with_12m_spend(_BUYERS_AT_CUTOFFS, "cutoff_date", "spent")}"""

SESSIONS = f"FROM {sessions('behavior_events')}"

REPAIRED_SITE_FEATURES = f"""
    WITH used AS (
        SELECT DISTINCT * EXCLUDE arrived_at, coalesce(trim(session_id, ' ') = '', true) AS unnamed
        FROM behavior_events
        WHERE customer_id IS NOT NULL AND event_timestamp >= DATE '2025-07-01' - 90 AND event_timestamp < '2025-07-01'),
    derived AS (SELECT customer_id, count(*) AS found FROM {sessions("(FROM used WHERE unnamed)")} GROUP BY ALL)
    SELECT customer_id, count(DISTINCT session_id) FILTER (NOT unnamed) AS given_sessions,
           coalesce(max(found), 0) AS derived_sessions, given_sessions + derived_sessions AS total_sessions_90d,
           coalesce(avg(session_duration_seconds), 0) AS avg_session_duration_90d,
           count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count_90d
    FROM used LEFT JOIN derived USING (customer_id) GROUP BY customer_id"""


def _reported_totals(lines_table: str) -> str:
    return f"""(
        SELECT customer_id, count(DISTINCT invoice_no) AS frequency, {spend_sql()} AS spend
        FROM {latest_per_key_sql(lines_table, "line_id", "extracted_at DESC")}
        WHERE customer_id IS NOT NULL AND invoice_date < '2025-02-01' GROUP BY ALL)"""


RESTATED_CUSTOMERS = f"""
    SELECT customer_id, coalesce(k.frequency, 0) AS known_frequency, coalesce(f.frequency, 0) AS final_frequency,
           coalesce(k.spend, 0) AS known_spend, coalesce(f.spend, 0) AS final_spend
    FROM {_reported_totals("(FROM invoice_lines WHERE extracted_at <= '2025-02-01 01:00:00')")} k
    FULL JOIN {_reported_totals("invoice_lines")} f USING (customer_id)
    WHERE known_frequency <> final_frequency OR known_spend <> final_spend"""

COHORT_CURVES = f"""
    WITH used AS (
        SELECT customer_id, {PRICE} AS price, date_trunc('month', invoice_date)::DATE AS month,
               min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM invoice_lines
        WHERE customer_id IS NOT NULL AND invoice_date >= '2000-01-01' AND invoice_date < '2025-07-01'),
    calendar AS (
        SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2025-07-01')))::INT AS month_no
        FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM used GROUP BY ALL))
    SELECT cohort_month, month_no, cohort_size, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(price), 0)::DOUBLE AS spend,
           (sum(sum(price)) OVER (PARTITION BY cohort_month ORDER BY month_no))::DOUBLE / cohort_size
           AS cumulative_value
    FROM calendar LEFT JOIN (SELECT *, date_diff('month', cohort_month, month) AS month_no FROM used)
    USING (cohort_month, month_no)
    GROUP BY cohort_month, month_no, cohort_size"""
