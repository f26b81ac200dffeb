"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyhouse.runtime.scratch import scratch_scope
from tallyhouse.runtime.session import build_session
from tests.helpers import large_table_paths
from tests.odd_tables import write_edge_case_tables


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        # Some tests aggregate stage metrics, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "1000000",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler isn't worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture(scope="module", params=["sample", "odd_as_if_large", "empty"])
def any_tables(request, spark, small_dir, odd_dir, empty_dir):
    if request.param == "odd_as_if_large":
        with large_table_paths(spark):
            yield odd_dir
    else:
        yield small_dir if request.param == "sample" else empty_dir


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield
