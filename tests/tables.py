"""Helpers for building small test tables from Python values. Columns omitted from a row are null."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.schemas import FEATURES, TABLE_SCHEMAS
from spendcast.sources.tables import create_small_df

parse_ts = datetime.fromisoformat


def make_df(spark, table, rows):
    """Create a DataFrame from rows using the table's schema."""
    return create_small_df(spark, rows, TABLE_SCHEMAS[table])


def append_parquet_file(directory, table, rows):
    """Write rows to a new Parquet file in a directory and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        directory / f"part-{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def make_invoice_line(
    line_id,
    customer_id=1,
    invoice_no="A1",
    day="2025-01-01",
    price=10.0,
    extracted="2025-01-02 01:00",
):
    """Build an invoice line with valid defaults."""
    return {
        "line_id": line_id,
        "customer_id": customer_id,
        "invoice_no": invoice_no,
        "invoice_date": parse_ts(day) if isinstance(day, str) else day,
        "sale_price": price,
        "extracted_at": parse_ts(extracted),
    }


def make_event(
    customer_id, event_time, session_id="s1", seconds=60, kind="page_view", arrived=None
):
    """Build a behavior event whose arrival time defaults to its event time."""
    return {
        "customer_id": customer_id,
        "session_id": session_id,
        "event_timestamp": parse_ts(event_time),
        "session_duration_seconds": seconds,
        "event_type": kind,
        "arrived_at": parse_ts(arrived or event_time),
    }


def make_record(put_id, customer_id, event_time="2025-06-30", **features):
    """Build a feature record with one string-valued entry per feature."""
    entries = [
        {"feature_name": name, "value_as_string": value}
        for name, value in features.items()
    ]
    timestamps = dict.fromkeys(("event_time", "written_at"), parse_ts(event_time))
    return {
        "put_id": put_id,
        "customer_id": customer_id,
        "entries": entries,
        **timestamps,
    }


def make_score_log(day, *predictions, kind="production"):
    """Build the prediction log rows for one run, with customer IDs starting at 1."""
    run_fields = {"run_date": day, "run_kind": kind, "model_version": 1}
    return [
        run_fields | {"customer_id": customer_id, "clv_prediction": value}
        for customer_id, value in enumerate(predictions, 1)
    ]


def make_stump_model(version, stage, low=100.0, high=200.0):
    """Build a registry row for a decision stump that predicts `low` if frequency is missing or below 5, else `high`."""
    return {
        "model_version": version,
        "stage": stage,
        "registered_at": parse_ts("2025-01-01"),
        "train_rmse": 100.0,
        "base_score": 0.0,
        "scaler": [{"feature": name, "mean": 1.0, "scale": 2.0} for name in FEATURES],
        "nodes": [
            {
                "tree": 0,
                "node": 0,
                "feature": "frequency",
                "threshold": 2.0,
                "missing_left": True,
            },
            {"tree": 0, "node": 1, "leaf": low},
            {"tree": 0, "node": 2, "leaf": high},
        ],
    }
