"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aeromart.session import build_session
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic cluster retries."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
