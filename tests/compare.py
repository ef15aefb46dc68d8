"""Helpers for comparing Spark results with DuckDB results and with each other."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from spendcast.schemas import TABLE_SCHEMAS


def run_sql(data_dir, query):
    """Run a DuckDB query with the tables in `data_dir` registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, query))


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sorted_rows(df.toArrow())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the row count of each shuffle stage, to three significant digits."""
    df.collect()
    return [
        int(float(count))
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(df)
        )
    ]


def _sorted_rows(table):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def _round_if_float(value):
    return round(value, 5) if isinstance(value, float) else value


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
