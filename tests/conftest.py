"""Shared fixtures for a local Spark session and the sample tables."""

import os
from contextlib import chdir

import pytest

from metricloom.session import build_session
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    # Start outside the repository so that workers cannot import this package, as on a cluster without it installed.
    with chdir(temp_dir):
        session = build_session("metricloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory) -> str:
    """Return a folder of the smallest sample tables with the edge-case rows from ``tests.odd_rows`` added."""
    return write_with_edge_case_rows(tiny_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins so that small data is processed like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
