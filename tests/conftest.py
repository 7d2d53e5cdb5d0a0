"""Shared fixtures: one Spark session and three test datasets."""

import pytest

from clearbook.session import build_session, session_settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import (
    NO_BROADCAST,
    DataSet,
    get_data_dir,
    connect_duckdb,
    has_cached_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("clearbook-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(autouse=True)
def session_is_left_as_found(spark):
    """Assert that the test leaks no cached tables, active streams or config changes."""
    original_settings = spark.conf.getAll
    yield
    assert not has_cached_tables(spark)
    assert not spark.streams.active
    assert spark.conf.getAll == original_settings


@pytest.fixture(scope="session")
def given():
    """Provide the medium-sized test tables."""
    path = get_data_dir("sf0.01")
    with connect_duckdb(path) as db:
        yield DataSet(path, db)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Provide small multi-file tables with nulls, ties, hot keys and other edge cases."""
    path = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(path)
    with connect_duckdb(path) as db:
        yield DataSet(path, db)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(path)
    with connect_duckdb(path) as db:
        yield DataSet(path, db)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate large lookup tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["given", "odd", "empty"])
def data(request):
    """Parametrize over all datasets. The edge-case dataset runs with broadcast joins disabled."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
