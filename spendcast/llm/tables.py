"""Helpers for loading corpus tables and locating the vocabulary files used by some operators."""

import os

from pyspark.sql import DataFrame, SparkSession

from spendcast.errors import MissingInputError
from spendcast.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_vocabulary_path(path: str) -> str:
    """Resolve a bare file name against TOKENIZER_DIR. A path that includes a directory is returned unchanged."""
    if os.path.dirname(path):
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"give the path of {path}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], path)
