"""Table schemas. Timestamps are timezone-naive and interpreted as UTC."""

from collections.abc import Iterable

# Model features and their storage types, in the order used by every feature array.
FEATURE_TYPES = {
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "tenure": "bigint",
    "purchase_count_30d": "bigint",
    "total_spend_30d": "double",
    "purchase_count_90d": "bigint",
    "total_spend_90d": "double",
    "total_sessions_90d": "bigint",
    "avg_session_duration_90d": "double",
    "add_to_cart_count_90d": "bigint",
}
FEATURES = tuple(FEATURE_TYPES)
PURCHASE_FEATURES = FEATURES[:8]
SITE_FEATURES = FEATURES[8:]
INTEGER_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "bigint")

TARGET = "target_12m_spend"
PROFILE_ATTRIBUTES = ("country", "acquisition_channel")

# Customer IDs are declared as bigint, but files and stores may contain string IDs, which are matched exactly.
NUMBER_IDS, TEXT_IDS = "bigint", "string"


def with_id_type(schema: str, id_type: str) -> str:
    """Return the DDL schema string with the type of `customer_id` set to `id_type`."""
    return schema.replace(f"customer_id {NUMBER_IDS}", f"customer_id {id_type}")


def build_feature_ddl(names: Iterable[str] = FEATURES) -> str:
    """Build the DDL column definitions for the given features."""
    return ", ".join(f"{name} {FEATURE_TYPES[name]}" for name in names)


TABLE_SCHEMAS = {
    "customer_profiles": "customer_id bigint, country string, acquisition_channel string",
    "invoice_lines": """
        line_id bigint, customer_id bigint, invoice_no string, invoice_date timestamp_ntz, sale_price double,
        extracted_at timestamp_ntz""",
    "behavior_events": """
        customer_id bigint, session_id string, event_timestamp timestamp_ntz, session_duration_seconds bigint,
        event_type string, arrived_at timestamp_ntz""",
    "event_messages": "sequence_no bigint, arrived_at timestamp_ntz, payload string",
    "feature_snapshots": f"""
        write_id bigint, customer_id bigint, event_time timestamp_ntz, written_at timestamp_ntz,
        {build_feature_ddl()}""",
    "feature_records": """
        put_id bigint, customer_id bigint, event_time timestamp_ntz, written_at timestamp_ntz,
        entries array<struct<feature_name: string, value_as_string: string>>""",
    "labelled_features": f"""
        row_id bigint, customer_id bigint, {build_feature_ddl()}, event_time timestamp_ntz, {TARGET} double""",
    "score_requests": "line_id bigint, line string",
    "prediction_log": "run_date date, run_kind string, model_version bigint, customer_id bigint, clv_prediction double",
    "regression_cases": f"case_id bigint, note string, {build_feature_ddl()}, expected_spend double, allowed_error double",
    "model_versions": """
        model_version bigint, stage string, registered_at timestamp_ntz, train_rmse double, base_score double,
        scaler array<struct<feature: string, mean: double, scale: double>>,
        nodes array<struct<
            tree: int, node: int, feature: string, threshold: double, missing_left: boolean, leaf: double>>""",
}
