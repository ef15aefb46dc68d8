"""DuckDB reference queries that define the expected results of the feature store queries in tests."""

from spendcast.schemas import FEATURES
from spendcast.sql import (
    DECODED_RECORDS,
    FINITE_FEATURES,
    LATEST_SNAPSHOTS,
    DEDUPLICATED_SNAPSHOTS,
    unpivot_features_sql,
    build_select_list,
    latest_per_key_sql,
)

LATEST_FEATURES = f"SELECT customer_id, write_id, event_time, {FINITE_FEATURES} FROM {LATEST_SNAPSHOTS}"

INVOICES_WITH_FEATURES = f"""
    SELECT i.*, write_id, event_time, {FINITE_FEATURES}
    FROM (SELECT customer_id, invoice_no, min(invoice_date) AS invoice_time FROM invoice_lines
          WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL) i
    ASOF LEFT JOIN {DEDUPLICATED_SNAPSHOTS} s ON s.customer_id = i.customer_id AND event_time <= invoice_time"""

# Omits `value_as_string` because a number has more than one valid string representation.
EXPORTED_VALUES = f"""
    SELECT customer_id, feature AS feature_name, event_time, value AS parsed_value
    FROM {unpivot_features_sql(LATEST_SNAPSHOTS)} WHERE value IS NOT NULL"""

TYPED_RECORDS = f"FROM {DECODED_RECORDS}"

MERGED_ONLINE_FEATURES = f"""
    SELECT customer_id,
           CASE WHEN u.event_time IS NULL THEN 'untouched' WHEN t.event_time IS NULL THEN 'inserted'
                WHEN u.event_time >= t.event_time THEN 'updated' ELSE 'stale' END AS action,
           {build_select_list("if(action IN ('inserted', 'updated'), u.{0}, t.{0}) AS {0}", ["event_time", *FEATURES])}
    FROM ({LATEST_FEATURES}) t
    FULL JOIN {latest_per_key_sql(f"(FROM {DECODED_RECORDS} WHERE readable)", "customer_id", "event_time DESC, put_id DESC")} u
    USING (customer_id)"""

_FEATURE_CHANGE_FLAGS = build_select_list(
    "{0} IS DISTINCT FROM lag({0}) OVER w",
    [name for name in FEATURES if name != "tenure"],
)

VALIDITY_INTERVALS = f"""
    WITH marked AS (
        SELECT *, row_number() OVER w = 1 OR list_bool_or([{_FEATURE_CHANGE_FLAGS}]) AS changed
        FROM (SELECT customer_id, event_time, write_id, {FINITE_FEATURES} FROM {DEDUPLICATED_SNAPSHOTS})
        WINDOW w AS (PARTITION BY customer_id ORDER BY event_time))
    SELECT customer_id, min(event_time) AS valid_from,
           lead(min(event_time)) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to,
           arg_min(write_id, event_time) AS write_id, count(*) AS snapshot_count
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY event_time) AS period FROM marked)
    GROUP BY customer_id, period"""
