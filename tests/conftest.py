"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerflow.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, INPUT_TABLES, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow one retry per task so that tests can inject a failure into the first attempt.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )
