"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from arcwise.session import build_session, session_settings
from tests.awkward_tables import TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        # Use small pages to avoid zeroing many megabytes of memory for every small aggregation.
        "spark.buffer.pageSize": "2m",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over typical, edge-case and empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate full-scale tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once without."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
