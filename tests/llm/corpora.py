"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from spendcast.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé   😀 日本語 x",
    "a\0b \x1c c",
    "12 34 !?",
    "x" * 300_000,
]


def make_random_text(seed, num_words=100, vocab_size=5000):
    """Generate a text of random words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements=1):
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts or row dicts. `doc_id` defaults to the zero-based row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return create_small_df(
        spark, [{"doc_id": i} | row for i, row in enumerate(records)], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df, *col_names):
    """Add the given columns, plus some whose names collide with the operators' internal columns."""
    internal_cols = (
        "id",
        "group",
        "payload",
        "digest",
        "src",
        "dst",
        "row",
        "count",
        "_salt",
        "_range",
        "with.dot",
    )
    return df.withColumns(dict.fromkeys((*internal_cols, *col_names), F.lit("clash")))


def collect_sorted_dicts(df, *sort_cols):
    """Collect a DataFrame's rows as dicts, sorted by `sort_cols` with nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in sort_cols]
    )


def run_sql(data_dir, table, query):
    """Run a DuckDB query against one table in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        return connection.sql(query).to_arrow_table()
