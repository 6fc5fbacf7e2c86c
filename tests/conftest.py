"""Shared fixtures for Spark sessions and source directories."""

import os
from pathlib import Path

import pytest

from smeltery.operators.running import SLICE_ROWS_SETTING
from smeltery.runtime.session import build_session, create_isolated_session
from smeltery.sinks.warehouse import BUCKET_BYTES_SETTING
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that simulates large tables: auto-broadcast is off and groups are sliced."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_SETTING: "8"}
    return create_isolated_session(spark, settings)


@pytest.fixture(scope="session")
def bucketed(spark):
    """Return a session in which even small keyed tables are bucketed and indexed."""
    return create_isolated_session(spark, {BUCKET_BYTES_SETTING: "9000"})


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Create a small source directory with ties, nulls, duplicates and malformed records."""
    generator = made_up.RandomDataGenerator(seed=1)
    return made_up.write_source(
        tmp_path_factory.mktemp("messy"), generator.landed, generator.records(700)
    )
