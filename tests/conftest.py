"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall.sources.tables import SOURCE_COLUMNS
from landfall.storage.lake import Lake
from tests.support.awkward import write_edge_case_sources
from tests.support.records import write_sources

pytest.register_assert_rewrite("tests.support.compare")

_SHORT_JOB_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.extraJavaOptions", " ".join(_SHORT_JOB_JVM_OPTIONS))
        .config("spark.driver.memory", "4g")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """A session with partition coalescing and auto-broadcast disabled to mimic large-scale runs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_root(data_folder: Path) -> str:
    """Path to realistic sample tables with 40,000 arrivals and 800 articles."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small source tables in which nearly every row is an edge case."""
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to source tables that are all empty except for `code_books`."""
    empty_tables = {name: [] for name in SOURCE_COLUMNS if name != "code_books"}
    return write_sources(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
