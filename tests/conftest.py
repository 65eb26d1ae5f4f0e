"""Fixtures for the Spark session and the input table directories used by the job tests."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from lagline.operators.ordering import SPAN_ROWS_SETTING
from lagline.session import create_session
from tests.awkward_tables import write_edge_case_tables

cloudpickle.register_pickle_by_value(tests)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the job tests on the tables in this folder, not on the awkward ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with tiny spans to exercise span boundaries, and a DST time zone to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # With so few rows, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        SPAN_ROWS_SETTING: "4",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of realistic sample tables, which have enough signal to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, sf0.01 among them",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def learning_tables(request) -> str:
    return request.config.getoption("--tables") or request.getfixturevalue(
        "sample_tables"
    )


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables, unless overridden by ``--tables``."""
    return request.config.getoption("--tables") or write_edge_case_tables(
        tmp_path_factory.mktemp("tables")
    )
