"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from starmill.session import build_session
from tests.awkward import (
    build_edge_case_dataset,
    build_empty_dataset,
    build_bad_schema_dataset,
)
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with a DST time zone and Turkish locale; neither may affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-Duser.language=tr -Duser.timezone=UTC"
                " -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with default settings, and on the code paths for large, skewed tables."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "large" else {}):
        yield


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return build_edge_case_dataset(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return build_empty_dataset(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def faulty_dir(tiny_dir, tmp_path_factory):
    return build_bad_schema_dataset(tiny_dir, tmp_path_factory.mktemp("faulty"))
