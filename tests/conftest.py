"""Shared fixtures for the Spark session and the datasets used by most tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from functools import cache
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.stops import with_failure_injection
from tests.support import STRESS_CONF, run_all_queries, settings, write_tables
from tickloom.session import build_session
from tickloom.sources.files import Location


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def strained(spark) -> Iterator[None]:
    with settings(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample tables with default settings and the edge-case tables with ``STRESS_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def all_runs(spark) -> Callable[[str], dict[str, Future]]:
    return cache(lambda input_dir: run_all_queries(spark, input_dir))


@pytest.fixture
def answer(all_runs, data_dir) -> Callable[[str], pa.Table]:
    """Return a function that gets a query's result by name. All queries run once per dataset, on first access."""
    return lambda query_name: all_runs(data_dir)[query_name].result().rows


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits() -> Iterator[None]:
    with mock.patch.object(
        Location, "publish_json", with_failure_injection(Location.publish_json)
    ):
        yield
