"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from regionlens.runtime.session import get_session
from tests.support import odd_tables, worked_example
from tests.support.tables import write_tables

# Each test's generated code is too short-lived to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "regionlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables large enough to span multiple tasks and slices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample data folders",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small edge-case tables in which most rows have data quality issues."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_tables())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    """Tables for eight states in four regions, with hand-calculated expected results."""
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.make())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
