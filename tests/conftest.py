"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from spendcast.schemas import TABLE_SCHEMAS
from spendcast.session import build_session
from tests.awkward import EdgeCaseDataGenerator
from tests.tables import append_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with DST, since results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("spendcast-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables at several scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    """Sample tables for about 200 customers."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root):
    """Sample tables for about 2,000 customers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small generated tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    generator = EdgeCaseDataGenerator(seed=1)
    for table in TABLE_SCHEMAS:
        generator.write(data_dir, table)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Dataset in which every table except `model_versions` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir / f"{table}.parquet", table, [])
    EdgeCaseDataGenerator(seed=1).write(data_dir, "model_versions")
    return str(data_dir)


@pytest.fixture
def out(tmp_path):
    """An unused output path."""
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small shuffles spread rows across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
