"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from kerbside.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "kerbside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # A zone with a DST gap within the test data exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            # On a local filesystem, the default manager spawns several processes per file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), models_only=True)


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Resolve the data directory fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)
