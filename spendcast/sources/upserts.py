"""Atomic updates on plain Parquet: an interrupted write leaves the previous table version readable.

Each write goes to a new numbered directory, which readers ignore until it is committed with a `_SUCCESS` marker. Files
are never modified or deleted; `superseded` lists what a retention job may remove. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.newest import get_latest_per_key
from spendcast.sources import folders
from spendcast.sources.tables import parse_schema, read_parquet_dirs

_FULL, _CHANGES = "full", "changes"
_MAX_DELTA_DIRS = 100


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for updates spread across the whole key space.

    An upsert writes only the changed rows as a delta. Readers deduplicate by key, keeping the row with the greatest
    `newest_by` and breaking ties by the latest write, so upserts are idempotent. Once the deltas outgrow the last full
    snapshot, the next upsert compacts them into a new one, which keeps total work proportional to the changes.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def read(self) -> DataFrame:
        """Read the table as of the last committed write."""
        active_dirs = self._live()
        stored_df = self._stored(active_dirs)
        return (self._winners(stored_df) if len(active_dirs) > 1 else stored_df).drop(
            "_write_no"
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or update the rows of `df`, which must have unique keys."""
        active_dirs = self._live()
        if active_dirs and not self._outgrown(active_dirs):
            self._write(df, _CHANGES)
        else:
            self._write(df, _FULL, fold_in=active_dirs)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with `df`, which must have unique keys."""
        self._write(df, _FULL)

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need."""
        active_dirs = self._live()
        paths = (
            f"{self.path}/{name}"
            for name in folders.list_children(self.spark, self.path)
        )
        return [path for path in paths if active_dirs and path < active_dirs[0]]

    def _live(self) -> list[str]:
        active_dirs = []
        for name in reversed(folders.list_children(self.spark, self.path)):
            if folders.has_success_marker(self.spark, f"{self.path}/{name}"):
                active_dirs.insert(0, f"{self.path}/{name}")
                if name.endswith(_FULL):
                    break
        return active_dirs

    def _outgrown(self, active_dirs: list[str]) -> bool:
        snapshot_size, *delta_sizes = (
            folders.size_in_bytes(self.spark, path) for path in active_dirs
        )
        return sum(delta_sizes) >= snapshot_size or len(delta_sizes) >= _MAX_DELTA_DIRS

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet_dirs(self.spark, paths, f"{self.schema}, _write_no int")

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.newest_by, "_write_no"])

    def _write(
        self, df: DataFrame, write_type: str, fold_in: Sequence[str] = ()
    ) -> None:
        sequence_number = _next_sequence_number(self.spark, self.path)
        df = df.to(parse_schema(self.schema)).withColumn(
            "_write_no", F.lit(sequence_number)
        )
        if fold_in:
            df = self._winners(self._stored(fold_in).unionByName(df))
        _write_new_dir(df, f"{self.path}/{sequence_number:08d}-{write_type}")


@dataclass(frozen=True)
class BlockTable:
    """A large copy-on-write table partitioned into numbered blocks, for updates that affect only a few blocks.

    An update writes new versions of only the affected blocks and commits them atomically. Reads are plain scans.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self, blocks: Sequence[int] | None = None) -> DataFrame:
        """Read the table, or only the given blocks, as of the last committed write."""
        versions_by_block = self._copies()
        paths = [
            versions_by_block[block][-1]
            for block in (versions_by_block if blocks is None else blocks)
            if block in versions_by_block
        ]
        return read_parquet_dirs(self.spark, paths, self.schema)

    def replace_blocks(self, df: DataFrame) -> None:
        """Replace every block that appears in the `block` column of `df`."""
        _write_new_dir(
            df,
            f"{self.path}/{_next_sequence_number(self.spark, self.path):08d}-blocks",
            "block",
        )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need."""
        return [path for versions in self._copies().values() for path in versions[:-1]]

    def _copies(self) -> dict[int, list[str]]:
        versions_by_block = {}
        for commit_dir in folders.list_completed_dirs(self.spark, self.path):
            for name in folders.list_children(self.spark, f"{self.path}/{commit_dir}"):
                versions_by_block.setdefault(
                    int(name.removeprefix("block=")), []
                ).append(f"{self.path}/{commit_dir}/{name}")
        return versions_by_block


def _next_sequence_number(spark: SparkSession, path: str) -> int:
    return (
        max(
            (
                int(name.partition("-")[0])
                for name in folders.list_children(spark, path)
            ),
            default=0,
        )
        + 1
    )


def _write_new_dir(df: DataFrame, directory: str, *partition_by: str) -> None:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(directory)
    folders.write_success_marker(df.sparkSession, directory)
