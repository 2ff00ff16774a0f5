"""Fixtures for a local Spark session, a warehouse and the raw datasets used to compare queries."""

import pytest

from proofbox.session import get_session
from proofbox.sinks.warehouse import Warehouse
from proofbox.sources.readers import read_sources
from tests.support import LARGE_DATA_SETTINGS, data_folder, settings, write_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a helper that writes test tables and reads them back, as views need stored tables."""
    return lambda tables: read_sources(
        spark, write_tables(tmp_path_factory.mktemp("raw"), tables)
    )


@pytest.fixture
def large_data(spark):
    """Force every operator to use its large-data code path."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test on both the small-data and large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def empty_location(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def untidy_location(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("untidy"), generate_dirty_tables())


@pytest.fixture(scope="module", params=["sample", "untidy", "empty"])
def dataset(request, spark):
    """Return a session and raw data path. Dirty data uses large-data and non-UTC settings."""
    if request.param == "sample":
        return spark, data_folder("sf0.01")
    if request.param == "empty":
        return spark, request.getfixturevalue("empty_location")
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session, request.getfixturevalue("untidy_location")
