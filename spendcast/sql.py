"""Building blocks of the DuckDB statements in the `sql` module of each subpackage.

Those statements say, in the plainest SQL, what the queries return. Tests compare the two; no job runs them.
"""

from collections.abc import Iterable

from spendcast.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAME_ROWS = f"(SELECT unnest({list(FEATURES)}) AS feature)"
LABELLED_ROWS = "(SELECT *, target_12m_spend AS y FROM labelled_features WHERE isfinite(target_12m_spend))"
PRODUCTION_SCORES = (
    "(FROM prediction_log WHERE run_kind = 'production' AND isfinite(clv_prediction))"
)
PRICE = "CASE WHEN isfinite(sale_price) THEN sale_price::DECIMAL(18, 2) ELSE 0 END"


def build_select_list(template: str, names: Iterable[str] = FEATURES) -> str:
    """A select list with `template` filled in for each name."""
    return ", ".join(template.format(name) for name in names)


FINITE_FEATURES = build_select_list("CASE WHEN isfinite({0}) THEN {0} END AS {0}")


def spend_sql(condition: str = "true") -> str:
    """Aggregate: the exact sum of the finite prices that meet a condition."""
    return f"coalesce(sum({PRICE}) FILTER ({condition}), 0)::DOUBLE"


def latest_per_key_sql(table: str, keys: str, order: str) -> str:
    """The first row of each key in the given order."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


LATEST_SNAPSHOTS = latest_per_key_sql(
    "feature_snapshots", "customer_id", "event_time DESC, write_id DESC"
)
DEDUPLICATED_SNAPSHOTS = latest_per_key_sql(
    "feature_snapshots", "customer_id, event_time", "write_id DESC"
)


def unpivot_features_sql(table: str) -> str:
    """One row per row of `table` and `feature`, with the `value` if it is finite."""
    values = build_select_list("CASE WHEN isfinite({0}) THEN {0}::DOUBLE END")
    return f"""(
        SELECT * EXCLUDE ({FEATURE_LIST}), unnest({list(FEATURES)}) AS feature, unnest([{values}]) AS value
        FROM {table})"""


def json_object_sql(text: str) -> str:
    """The text as JSON if it is one object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


CUSTOMER_ID_FROM_JSON = """
    CASE WHEN regexp_full_match(doc ->> 'CustomerID', '-?[0-9]+') THEN try_cast(doc ->> 'CustomerID' AS BIGINT) END"""
REQUESTS = f"(SELECT line_id, {json_object_sql('line')} AS doc, {CUSTOMER_ID_FROM_JSON} AS customer_id FROM score_requests)"
ACTIVE_CUSTOMERS = (
    f"(SELECT DISTINCT customer_id FROM {REQUESTS} WHERE customer_id IS NOT NULL)"
)

UNPIVOTED_RECORDS = rf"""(
    SELECT put_id, customer_id, event_time, feature, len(found) AS entry_count,
           CASE WHEN len(found) = 0 THEN 0
                WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS value
    FROM (SELECT *, [e FOR e IN entries IF e.feature_name = feature] AS found, found[-1].value_as_string AS text
          FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM feature_records)))"""
DECODED_RECORDS = f"""(
    SELECT put_id, customer_id, event_time, {build_select_list("max(value) FILTER (feature = '{0}') AS {0}")},
           (count(*) FILTER (entry_count = 0))::INT AS absent_count, count(value) = count(*) AS readable
    FROM {UNPIVOTED_RECORDS} GROUP BY ALL)"""
CURRENT_RECORDS = latest_per_key_sql(
    DECODED_RECORDS, "customer_id", "event_time DESC, put_id DESC"
)
READABLE_RECORDS = f"(FROM {CURRENT_RECORDS} WHERE readable)"


def stage_version_sql(stage: str) -> str:
    """The highest version in a stage."""
    return f"(SELECT max(model_version) FROM model_versions WHERE stage = '{stage}')"


def tree_leaves_sql(table: str, key: str, versions: str = "true") -> str:
    """The `leaf` that each row of `table` reaches in each `tree` of the versions that meet a condition."""
    return f"""(
        WITH RECURSIVE
        models AS (FROM model_versions WHERE {versions}),
        trees AS MATERIALIZED (SELECT model_version, base_score, unnest(nodes, recursive := true) FROM models),
        scaled AS MATERIALIZED (
            SELECT {key}, model_version, feature, (value - mean) / scale AS z
            FROM {unpivot_features_sql(f"(SELECT {key}, {FEATURE_LIST} FROM {table})")}
            JOIN (SELECT model_version, unnest(scaler, recursive := true) FROM models) USING (feature)),
        walk AS (
            SELECT {key}, trees.* FROM (SELECT DISTINCT {key}, model_version FROM scaled)
            JOIN trees USING (model_version) WHERE node = 0
            UNION ALL
            SELECT step.{key}, trees.* FROM (
                SELECT {key}, model_version, tree, 2 * node + if(coalesce(z < threshold, missing_left), 1, 2) AS node
                FROM walk JOIN scaled USING ({key}, model_version, feature)) step
            JOIN trees USING (model_version, tree, node))
        SELECT {key}, model_version, base_score, tree, leaf FROM walk WHERE leaf IS NOT NULL)"""


def predictions_sql(table: str, key: str, versions: str = "true") -> str:
    """`key`, `model_version` and prediction `p` for each row of `table` and each version that meets a condition."""
    return f"""(
        SELECT {key}, model_version, max(base_score) + sum(leaf) AS p
        FROM {tree_leaves_sql(table, key, versions)} GROUP BY ALL)"""


def scored_rows_sql(table: str, key: str, stage: str = "Production") -> str:
    """The rows of `table` with the `model_version` in a stage and its prediction `p`."""
    return f"(FROM {table} JOIN {predictions_sql(table, key, f'model_version = {stage_version_sql(stage)}')} USING ({key}))"


def average_rank(score: str, groups: str) -> str:
    """Window: the rank by descending score, with ties averaged."""
    tied = f"count(*) OVER (PARTITION BY {groups}, {score})"
    return f"(rank() OVER (PARTITION BY {groups} ORDER BY {score} DESC) + ({tied} - 1) / 2)"


def metrics_sql(table: str, groups: str) -> str:
    """Per group of a table with actuals `y` and predictions `p`: `n`, both means, `rmse` and `gini`."""
    return f"""(
        SELECT {groups}, count(*) AS n, avg(p) AS mean_prediction, avg(y) AS mean_actual,
               sqrt(avg((y - p) ** 2)) AS rmse,
               if(sum(y::DECIMAL(38, 6)) = 0, 0, 2 * sum(y * (size + 1 - r)) / (count(*) * sum(y)) - 1) AS gini
        FROM (SELECT *, {average_rank("p", groups)} AS r, count(*) OVER (PARTITION BY {groups}) AS size FROM {table})
        GROUP BY {groups})"""


def profile_slices_sql(table: str) -> str:
    """One row per row of `table` and profile `attribute` for which its customer has a value, the `slice`."""
    return f"""(
        FROM (SELECT *, unnest(['country', 'acquisition_channel']) AS attribute,
                     unnest([country, acquisition_channel]) AS slice
              FROM {table} JOIN customer_profiles USING (customer_id))
        WHERE slice IS NOT NULL)"""


def drift_sql(baseline: str, compared: str) -> str:
    """`row_count`, `psi` and `alert` per `day` and `series` of `compared`; both tables hold `series` and `value`."""
    bin_no = "if(value IS NULL, 10, len([e FOR e IN coalesce(edges, []) IF e < value]))"
    return f"""(
        WITH base AS {baseline}, later AS {compared},
        cuts AS (
            SELECT series, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
            FROM (SELECT series, list(value ORDER BY value) AS ordered FROM base WHERE value IS NOT NULL GROUP BY ALL)),
        expected AS (
            SELECT series, bin, count(*) / sum(count(*)) OVER (PARTITION BY series) AS e
            FROM (SELECT series, {bin_no} AS bin FROM base LEFT JOIN cuts USING (series)) GROUP BY series, bin),
        actual AS (
            SELECT day, series, {bin_no} AS bin, count(*) AS hits
            FROM later LEFT JOIN cuts USING (series) GROUP BY ALL),
        bins AS (
            SELECT *, unnest(range(11)) AS bin
            FROM (SELECT day, series, count(*) AS row_count FROM later GROUP BY ALL))
        SELECT day, series, row_count, sum((a - b) * ln(a / b)) AS psi,
               CASE WHEN psi > 0.25 THEN 'high' WHEN psi > 0.1 THEN 'medium' ELSE 'none' END AS alert
        FROM (SELECT *, greatest(hits / row_count, 0.0001) AS a, greatest(e, 0.0001) AS b
              FROM bins LEFT JOIN actual USING (day, series, bin) LEFT JOIN expected USING (series, bin))
        GROUP BY day, series, row_count)"""
