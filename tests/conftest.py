"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quoteflow.session import build_session
from quoteflow.sources.lake import Lake
from tests.markets import write_edge_case_market
from tests.sessions import STRESS_SETTINGS, session_with

# The tests run thousands of tiny jobs, so fast JIT compilation matters more than peak throughput.
FAST_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=[{}, STRESS_SETTINGS], ids=["whole", "sliced"])
def session(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test twice: with default settings and with settings that force the large-data code paths."""
    return session_with(spark, request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
