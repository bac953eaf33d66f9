"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tests import odd_tables
from tests.making import large_input_paths
from tillstream.session import create_session, session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_conf(spark, settings))


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
