"""File and directory helpers built on the Hadoop FileSystem API. None of them delete data."""

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entries by name, excluding hidden ones that Spark skips. Empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under a path, or None if there is none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        name = file_iterator.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the `_SUCCESS` marker written by Spark or `write_success_marker`."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Create the `_SUCCESS` marker that flags a directory as completely written."""
    touch(spark, f"{directory}/{_SUCCESS_MARKER}")


def list_completed_dirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that have a `_SUCCESS` marker."""
    return [
        name
        for name in list_children(spark, directory)
        if has_success_marker(spark, f"{directory}/{name}")
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
