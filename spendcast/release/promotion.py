"""Promote a tested model to production and rescore all customers so old and new predictions can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.errors import CheckFailedError
from spendcast.model.registry import ARCHIVED, PRODUCTION, READY_FOR_CANARY, Registry
from spendcast.release.contest import Contest
from spendcast.session import checkpoint, new_run_dir
from spendcast.sources.exchange import write_scores
from spendcast.sources.progress import Progress
from spendcast.sources.tables import table_path
from spendcast.store.online import read_serving_features


def run_promotion(
    spark: SparkSession,
    *,
    registry: str,
    store: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Move a version, by default the Ready-for-Canary one, to Production, archive its predecessors, and rescore.

    The new scores go to <output>/scores. The stage moves are one write, and before it both versions are recorded in
    `output`. A retry with the same `output` therefore finishes that promotion, and does not pick another version.
    """
    model_registry = Registry.open(spark, registry)
    old_version, new_version = _resolve_promotion_versions(
        model_registry, Progress(spark, output), version
    )
    model_registry.move(new_version, PRODUCTION, archive_others=True)
    new_model = Registry.open(spark, registry).in_stage(PRODUCTION)
    models = Contest(
        new_model if old_version is None else model_registry.version(old_version),
        new_model,
    )

    old_prediction = (
        F.lit(None).cast("double")
        if old_version is None
        else models.prediction(models.champion)
    )
    customers = read_serving_features(spark, store, models.features).filter("readable")
    scored = checkpoint(
        customers.select(
            "customer_id",
            F.lit(old_version).cast("bigint").alias("old_version"),
            F.lit(new_model.version).cast("bigint").alias("new_version"),
            old_prediction.alias("old_prediction"),
            models.prediction(new_model).alias("new_prediction"),
        )
    )
    write_scores(scored, f"{output}/scores", "new_prediction")
    return scored


def promote_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's value before and after promoting the Ready-for-Canary model in a copy of the registry."""
    run_dir = new_run_dir(spark, "promotion")
    registry = Registry.of_tables(spark, data_dir).copy_to(f"{run_dir}/registry")
    store = table_path(data_dir, "feature_records")
    return run_promotion(spark, registry=registry.path, store=store, output=run_dir)


def _resolve_promotion_versions(
    model_registry: Registry, progress: Progress, version: int | None
) -> tuple[int | None, int]:
    """Return the (old, new) versions, reusing the last recorded pair, if any, unless another version is requested."""
    recorded_plans = progress.finished()
    if recorded_plans:
        _, old_version, new_version = (
            int(part) if part else None for part in recorded_plans[-1].split("_")
        )
        is_archived = model_registry.stages().get(new_version) == ARCHIVED
        if version in (None, new_version) and not is_archived:
            return old_version, new_version
        if version is None:
            raise CheckFailedError(
                f"{progress.output} is from promoting version {new_version}, since archived; name a version"
            )
    new_version = model_registry.pick(version, READY_FOR_CANARY).version
    old_version = max(
        (
            model_version
            for model_version, stage in model_registry.stages().items()
            if stage == PRODUCTION
        ),
        default=None,
    )
    progress.finish(
        f"{len(recorded_plans):06}_{'' if old_version is None else old_version}_{new_version}"
    )
    return old_version, new_version
