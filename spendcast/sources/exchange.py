"""Readers and writers for files shared with other teams: exports, requests, scores, training data, lists, reports."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendcast.errors import MissingInputError
from spendcast.functions.columns import quoted
from spendcast.functions.features import get_feature_names
from spendcast.functions.numbers import finite_or_null
from spendcast.operators.ranking import with_positions
from spendcast.schemas import (
    FEATURES,
    NUMBER_IDS,
    PROFILE_ATTRIBUTES,
    TABLE_SCHEMAS,
    TARGET,
    INTEGER_FEATURES,
)
from spendcast.session import checkpoint
from spendcast.sources import folders
from spendcast.sources.tables import (
    cast_declared_columns,
    get_id_type,
    parse_schema,
    read_table,
)

# Maps internal column names to the names used in external files.
INTERNAL_TO_EXTERNAL_NAMES = {
    "customer_id": "CustomerID",
    "invoice_no": "InvoiceNo",
    "invoice_date": "InvoiceDate",
    "sale_price": "SalePrice",
    "tenure": "T",
    "event_time": "EventTime",
    "clv_prediction": "CLV_Prediction",
}
EXTERNAL_TO_INTERNAL_NAMES = {
    external: internal for internal, external in INTERNAL_TO_EXTERNAL_NAMES.items()
}

_SCORE_LINE_SCHEMA = "CustomerID {id_type}, CLV_Prediction double"
_SUFFIX_FORMATS = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "txt": "json",
}


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Infer the file format from the extension of the path or of a file under it. Return None if unknown."""
    return _format_from_suffix(
        path.rstrip("/").rpartition("/")[2]
    ) or _format_from_suffix(folders.find_first_file(spark, path) or "")


def require_format(spark: SparkSession, path: str, *allowed_formats: str) -> str:
    """Return the detected format, raising `MissingInputError` if the path is missing or the format is not allowed."""
    if not folders.exists(spark, path):
        raise MissingInputError(f"there is nothing at {path}")
    file_format = detect_format(spark, path)
    if file_format not in allowed_formats:
        raise MissingInputError(
            f"expected {' or '.join(allowed_formats)} files at {path}"
        )
    return file_format


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns required for feature computation from a Parquet table of invoice lines."""
    return _read_columns(
        spark,
        path,
        "invoice_lines",
        ["customer_id", "invoice_no", "invoice_date", "sale_price"],
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns required for feature computation from a Parquet table of site events."""
    required_cols = [
        "customer_id",
        "session_id",
        "event_timestamp",
        "session_duration_seconds",
        "event_type",
    ]
    return _read_columns(spark, path, "behavior_events", required_cols)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read score requests as (`line_id`, `line`) from JSON Lines files or a Parquet table of raw lines.

    Lines are not parsed here, so that malformed ones can be quarantined unchanged.
    """
    if require_format(spark, path, "json", "parquet") == "parquet":
        return read_table(spark, path, "score_requests")
    lines_df = spark.read.schema("line string").text(path)
    return lines_df.select(F.monotonically_increasing_id().alias("line_id"), "line")


def read_training_file(
    spark: SparkSession, path: str, target_col: str = TARGET
) -> DataFrame:
    """Read labelled rows from Parquet, or from CSV with a header and columns in any order.

    `target_col` is renamed to `TARGET`. All other numeric columns except IDs are features, and string columns are kept
    as attributes. Known columns are cast to their declared types, and missing ID or timestamp columns are added.
    """
    is_csv = require_format(spark, path, "csv", "parquet") == "csv"
    df = (
        _read_csv_as_text(spark, path) if is_csv else spark.read.parquet(path)
    ).withColumnsRenamed(EXTERNAL_TO_INTERNAL_NAMES)
    require_columns(df, [target_col], path)
    if invalid_names := [name for name in df.columns if re.search(r"[`'\\{}]", name)]:
        raise MissingInputError(
            f"column names at {path} must not hold quotes, braces or backslashes: {', '.join(invalid_names)}"
        )
    df = (
        df
        if target_col == TARGET
        else df.drop(TARGET).withColumnRenamed(target_col, TARGET)
    )
    df = _cast_to_declared_types(_parse_numeric_columns(df) if is_csv else df)
    if not get_feature_names(df):
        raise MissingInputError(f"the table at {path} has no numeric feature")
    return df if "row_id" in df.columns else _with_row_ids(df)


def write_scores(
    scored_df: DataFrame,
    path: str,
    prediction_col: str = "clv_prediction",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the scores at `path` with one JSON line per row, containing CustomerID and CLV_Prediction."""
    output_df = scored_df.select(
        "customer_id", F.col(prediction_col).alias("clv_prediction"), *partition_by
    )
    writer = (
        output_df.withColumnsRenamed(INTERNAL_TO_EXTERNAL_NAMES)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).json(path)


def read_scores(spark: SparkSession, path: str, id_type: str = NUMBER_IDS) -> DataFrame:
    """Read JSON Lines scores as (`customer_id`, `clv_prediction`)."""
    return spark.read.json(
        path, _SCORE_LINE_SCHEMA.format(id_type=id_type), mode="FAILFAST"
    ).withColumnsRenamed(EXTERNAL_TO_INTERNAL_NAMES)


def read_score_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores of multiple runs from a Parquet log or from JSON Lines files.

    JSON input provides `run_date`, `model_version` and `run_kind` as fields or as partition directories, as written by
    batch scoring. A missing `run_kind` defaults to production.
    """
    if require_format(spark, path, "json", "parquet") == "parquet":
        return read_table(spark, path, "prediction_log")
    schema = f"{_SCORE_LINE_SCHEMA.format(id_type=NUMBER_IDS)}, run_date date, run_kind string, model_version bigint"
    scores_df = spark.read.json(path, schema, mode="FAILFAST").withColumnsRenamed(
        EXTERNAL_TO_INTERNAL_NAMES
    )
    return scores_df.fillna({"run_kind": "production"}).select(
        *cast_declared_columns("prediction_log")
    )


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a CSV output, writing a header to every file and preserving leading and trailing whitespace."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report(report_df: DataFrame, path: str) -> None:
    """Overwrite a report directory with one JSON document per row, writing undefined metrics as explicit nulls."""
    report_df.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by `write_report`. Missing fields are read as null."""
    return spark.read.json(path, schema, mode="FAILFAST")


def require_columns(df: DataFrame, required_cols: Sequence[str], path: str) -> None:
    """Raise `MissingInputError` if any required column is missing."""
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise MissingInputError(f"the table at {path} lacks {', '.join(missing_cols)}")


def _read_columns(
    spark: SparkSession, path: str, table: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read the required columns in their declared types, renaming external columns and casting where needed.

    The file schema is checked first, because a declared column missing from the files would silently be read as null.
    String customer IDs are not cast.
    """
    raw_df = spark.read.parquet(path)
    typed_df = read_table(spark, path, table).select(*required_cols)
    if set(typed_df.dtypes) <= set(raw_df.dtypes):
        return typed_df
    renamed_df = raw_df.withColumnsRenamed(EXTERNAL_TO_INTERNAL_NAMES)
    require_columns(renamed_df, required_cols, path)
    column_types = dict(typed_df.dtypes) | {"customer_id": get_id_type(renamed_df)}
    return renamed_df.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    )


def _read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.csv(path, header=True).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return spark.read.csv(
        path,
        string_schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast numeric string columns, inferring in one pass whether customer IDs and undeclared columns are numeric."""
    known_cols = {
        *parse_schema(TABLE_SCHEMAS["labelled_features"]).names,
        *PROFILE_ATTRIBUTES,
    }
    non_numeric_checks = {
        name: f"{quoted(name)} IS NOT NULL AND try_cast({quoted(name)} AS double) IS NULL"
        for name in df.columns
        if name not in known_cols
    }
    if "customer_id" in df.columns:
        non_numeric_checks["customer_id"] = (
            "customer_id IS DISTINCT FROM string(try_cast(customer_id AS bigint))"
        )
    check_results = (
        df.selectExpr(
            *(f"any({check})" for check in non_numeric_checks.values())
        ).first()
        if non_numeric_checks
        else ()
    )
    numeric_cols = [
        name
        for name, has_text in zip(non_numeric_checks, check_results, strict=True)
        if not has_text
    ]
    # Other tools write counts as 3.0 when a column has nulls, and use NaN and infinity literals that only a cast parses.
    column_types = {
        name: NUMBER_IDS if name == "customer_id" else "double"
        for name in (*numeric_cols, *FEATURES)
    }
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(column_types[name])
            for name in df.columns
            if name in column_types
        }
    )


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    """Select the known training columns in their declared order and types, followed by any extra columns."""
    missing_cols = {
        name: F.lit(None)
        for name in ("customer_id", "event_time")
        if name not in df.columns
    }
    filled_df = df.withColumns(
        missing_cols
        | {
            name: finite_or_null(name)
            for name in INTEGER_FEATURES
            if name in df.columns
        }
    )
    column_types = {
        field.name: field.dataType
        for field in parse_schema(TABLE_SCHEMAS["labelled_features"])
    }
    column_types["customer_id"] = get_id_type(df)
    declared_cols = (
        F.col(name).cast(dtype)
        for name, dtype in column_types.items()
        if name in filled_df.columns
    )
    return filled_df.select(
        *declared_cols,
        *(quoted(name) for name in df.columns if name not in column_types),
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add `row_id`, a hash of customer, event time and row number within that pair, so it is stable across file splits."""
    hashed_df = df.withColumn("_content", F.xxhash64(F.to_json(F.struct("*"))))
    numbered_df = with_positions(hashed_df, ["customer_id", "event_time"], ["_content"])
    row_id = F.xxhash64(
        F.to_json(F.struct("customer_id", "event_time", "list_position"))
    )
    return checkpoint(
        numbered_df.select(row_id.alias("row_id"), *map(quoted, df.columns))
    )


def _format_from_suffix(filename: str) -> str | None:
    return next(
        (
            _SUFFIX_FORMATS[suffix]
            for suffix in reversed(filename.split(".")[1:])
            if suffix in _SUFFIX_FORMATS
        ),
        None,
    )
