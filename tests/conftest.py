"""Shared fixtures for the Spark session and sample data stores."""

import os
from pathlib import Path

import pytest

from fareloom.session import build_session
from fareloom.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.feeds import write_store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample store {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_store():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def sample_store():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"))
