"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from lendmart import Ledger, build_session
from tests import awkward, worked_example
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.TABLES)


@pytest.fixture
def example(spark, example_folder) -> Ledger:
    """Return the ledger for the hand-calculated example."""
    return Ledger.from_folder(spark, example_folder)


@pytest.fixture(params=["UTC", "America/Lima"])
def machine_zone(spark, request):
    """Set the JVM default time zone for the duration of the test."""
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(request.param))
    yield
    time_zone_cls.setDefault(original_zone)
