"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests import datasets
from tierlake import Lake, build_session
from tierlake.operators.skew import MIN_HOT_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # The JVM's optimizing compiler does not pay off on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a non-UTC zone with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
        # Lower the threshold so that keys with a few dozen rows exercise the hot-key code path.
        MIN_HOT_ROWS: "40",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return datasets.write_messy_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def population_dir(tmp_path_factory):
    return datasets.write_subscriber_dataset(tmp_path_factory.mktemp("population"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(tmp_path):
    return Lake.under(tmp_path)


@pytest.fixture
def path(tmp_path):
    """Return a table path containing a space, to catch path-encoding bugs."""
    return str(tmp_path / "a table")
