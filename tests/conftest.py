"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest

from storypulse.session import build_session
from storypulse.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession, using a time zone with daylight saving to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir):
    return Tables(spark, odd_dir)
