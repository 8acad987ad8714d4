"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from postlytics.session import get_spark


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset exposes any computation that does not use UTC.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_spark("postlytics tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
