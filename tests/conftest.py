"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import SparkSession

from shoplake.session import build_session
from shoplake.sources.inputs import TABLE_SCHEMAS
from tests.awkward_tables import make_edge_case_tables
from tests.support import Tables, settings

# Force small inputs through the query plans used for large ones, in a time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoplake tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def retry_sleep() -> Iterator[Mock]:
    """Mock `sleep` so that failing steps retry without delay."""
    with patch("shoplake.plans.steps.sleep") as mock_sleep:
        yield mock_sleep


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.create(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def awkward_files(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    return Tables.create(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def awkward(awkward_files: Tables, cluster_like: SparkSession) -> Tables:
    return awkward_files


@pytest.fixture(params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> Tables:
    return request.getfixturevalue(request.param)
