"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid

import pytest

from tests.samples import write_edge_case_tables, write_tables
from wardflow.operators.skew import MIN_SLICE_ROWS_CONF_KEY
from wardflow.session import build_session, session_settings
from wardflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wardflow-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose code that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths: disable automatic broadcast joins and split hot keys."""
    settings = {
        MIN_SLICE_ROWS_CONF_KEY: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "odd"])
def data_dir(request):
    """Provide standard data with default settings, then edge cases with large-table settings."""
    if request.param == "usual":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")
