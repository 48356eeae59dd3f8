"""Fixtures for a shared Spark session, per-test workspaces, and the sample tables in ``TEST_DATA_DIR``."""

import os
import time
import uuid

import pytest

from feedloom.session import build_session
from feedloom.storage.workspace import Workspace
from tests.helpers import ParquetStreamSource


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark converts timestamps to Python datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def jdbc_url():
    """Return the URL of an empty in-memory Derby database. Derby ships with Spark and runs in its process."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_sample_data_path("sf0.1")
