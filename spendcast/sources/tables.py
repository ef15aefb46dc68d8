"""Readers and writers for Parquet tables with declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.functions.columns import quoted
from spendcast.schemas import NUMBER_IDS, TABLE_SCHEMAS, TEXT_IDS, with_id_type
from spendcast.sources import folders


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL schema string into a `StructType`."""
    return StructType.fromDDL(ddl)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a source table from `data_dir` by name."""
    return read_table(spark, table_path(data_dir, table), table)


def read_table(
    spark: SparkSession, path: str, table: str, id_type: str = NUMBER_IDS
) -> DataFrame:
    """Read Parquet files with the declared schema of `table`, selecting only the declared columns."""
    schema = with_id_type(TABLE_SCHEMAS[table], id_type)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*parse_schema(schema).names)
    )


def get_id_type(df: DataFrame) -> str:
    """Return `TEXT_IDS` if `customer_id` is a string column, otherwise `NUMBER_IDS`."""
    return TEXT_IDS if ("customer_id", TEXT_IDS) in df.dtypes else NUMBER_IDS


def read_id_type(spark: SparkSession, path: str) -> str | None:
    """Return the `customer_id` type of the Parquet files at a path, or None if there are no files yet."""
    return (
        get_id_type(spark.read.parquet(path))
        if folders.find_first_file(spark, path)
        else None
    )


def cast_declared_columns(table: str) -> list[Column]:
    """Return expressions that cast a table's columns to their declared types, for loosely typed sources."""
    return [
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in parse_schema(TABLE_SCHEMAS[table])
    ]


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet output, returning an empty DataFrame if the path does not exist yet."""
    return read_parquet_dirs(
        spark, [path] if folders.exists(spark, path) else [], schema
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet directories into a single DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at `path` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_output(df.sparkSession, path, df.schema).select(
        *map(quoted, df.columns)
    )


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local parameter or result rows, using Arrow to avoid starting Python workers."""
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
