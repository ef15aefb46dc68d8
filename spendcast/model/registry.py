"""The model registry: a small table with one row per version, holding its stage, scaler and trees."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.errors import CheckFailedError, MissingInputError
from spendcast.functions.times import utc_now
from spendcast.model.ensemble import ValueModel
from spendcast.schemas import TABLE_SCHEMAS
from spendcast.sources.tables import read_table, create_small_df, table_path
from spendcast.sources.upserts import KeyedTable

# Lifecycle stages of a model version.
UNSTAGED = "None"
STAGING = "Staging"
READY_FOR_CANARY = "Ready-for-Canary"
PRODUCTION = "Production"
ARCHIVED = "Archived"


@dataclass
class Registry:
    """The model versions stored at a path, read once and cached. The table grows with releases, not data volume.

    A plain Parquet export is read-only; use `copy_to` to create a writable registry. Each update is a single atomic
    write, so readers never see a partially applied set of stage transitions.
    """

    spark: SparkSession
    path: str
    rows: dict[int, dict]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Registry":
        """Read a registry or a Parquet export of one."""
        table = _get_versions_table(spark, path)
        versions_df = (
            table.read()
            if table.exists()
            else read_table(spark, path, "model_versions")
        )
        return cls(
            spark,
            path,
            {row["model_version"]: row for row in versions_df.toArrow().to_pylist()},
        )

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> "Registry":
        """Open the registry export stored alongside the source tables in `data_dir`."""
        return cls.open(spark, table_path(data_dir, "model_versions"))

    def copy_to(self, path: str) -> "Registry":
        """Create a writable copy at `path`. A copy left by an earlier attempt is reused, with its changes intact."""
        if _get_versions_table(self.spark, path).exists():
            return Registry.open(self.spark, path)
        _get_versions_table(self.spark, path).replace(self._frame(self.rows))
        return Registry(self.spark, path, dict(self.rows))

    def stages(self) -> dict[int, str]:
        """Return a mapping from version to stage."""
        return {version: row["stage"] for version, row in self.rows.items()}

    def models(self) -> list[ValueModel]:
        """Return all registered models, oldest first."""
        return [self.version(version) for version in sorted(self.rows)]

    def version(self, version: int) -> ValueModel:
        """Return the model with the given version number."""
        if version not in self.rows:
            raise MissingInputError(
                f"the registry at {self.path} has no version {version}"
            )
        return ValueModel.from_row(self.rows[version])

    def in_stage(self, stage: str) -> ValueModel:
        """Return the latest model version in `stage`."""
        versions = [
            version
            for version, current_stage in self.stages().items()
            if current_stage == stage
        ]
        if not versions:
            raise MissingInputError(
                f"the registry at {self.path} has no version in stage {stage}"
            )
        return self.version(max(versions))

    def pick(self, version: int | None, stage: str) -> ValueModel:
        """Return the given model version, or the latest one in `stage` if `version` is None."""
        return self.in_stage(stage) if version is None else self.version(version)

    def register(self, model: ValueModel) -> int:
        """Register a model as the next version, unstaged. If it is already registered, return its existing version."""
        for existing in self.models():
            if existing == replace(model, version=existing.version):
                return existing.version
        version = max(self.rows, default=0) + 1
        self._save(
            {
                version: model.to_row()
                | {
                    "model_version": version,
                    "stage": UNSTAGED,
                    "registered_at": utc_now(),
                }
            }
        )
        return version

    def move(self, version: int, stage: str, archive_others: bool = False) -> None:
        """Transition a version to `stage`. If `archive_others` is set, archive the other versions in that stage."""
        self.version(version)
        to_archive = [
            v
            for v, current_stage in self.stages().items()
            if archive_others and current_stage == stage
        ]
        transitions = dict.fromkeys(to_archive, ARCHIVED) | {version: stage}
        if any(
            self.rows[v]["stage"] != new_stage for v, new_stage in transitions.items()
        ):
            self._save(
                {
                    v: self.rows[v] | {"stage": new_stage}
                    for v, new_stage in transitions.items()
                }
            )

    def _save(self, updates: dict[int, dict]) -> None:
        table = _get_versions_table(self.spark, self.path)
        if not table.exists():
            raise CheckFailedError(
                f"{self.path} is a read-only export; make a registry from it with copy-registry"
            )
        table.replace(self._frame(self.rows | updates))
        self.rows |= updates

    def _frame(self, rows: dict[int, dict]) -> DataFrame:
        return create_small_df(
            self.spark, rows.values(), TABLE_SCHEMAS["model_versions"]
        ).coalesce(1)


def copy_registry(spark: SparkSession, *, source: str, target: str) -> str:
    """Create a writable model registry from a Parquet export or another registry."""
    return Registry.open(spark, source).copy_to(target).path


def _get_versions_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{path}/versions",
        TABLE_SCHEMAS["model_versions"],
        keys=["model_version"],
    )
