"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import CLUSTER_LIKE_CONF, NAN, session_settings
from twofold import ColumnRoles, build_session
from twofold.plans.tables import subscriber_roles, read_usable_subscribers
from twofold.runtime import materialize_parquet
from twofold.workflows.preparation import prepare


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "twofold tests",
        master="local[*,2]",
        config={
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Directory of the telecom tables with about 500 subscribers."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Directory of the telecom tables with about 5,000 subscribers, enough for model evaluation."""
    return get_test_data_dir("sf0.01")


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large-table execution on small tables: many partitions and no automatic broadcast joins."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def accounts(spark):
    """Nine rows that can be checked by hand, including a duplicate, an all-null row, null values and a NaN."""
    rows = [
        ("a1", "basic", 10.0, 1, "no"),
        ("a2", "basic", 20.0, 2, "no"),
        ("a2", "basic", 20.0, 2, "no"),
        ("a3", "plus", 30.0, 2, "no"),
        ("a4", "plus", 40.0, 5, "yes"),
        ("a5", "pro", None, 4, "yes"),
        ("a6", None, NAN, 0, "no"),
        (None, "basic", 50.0, 3, "no"),
        (None, None, None, None, None),
    ]
    return materialize_parquet(
        spark.createDataFrame(
            rows, "id string, plan string, mins double, calls int, churn string"
        )
    )


@pytest.fixture(scope="session")
def account_roles():
    return ColumnRoles(
        "id", "churn", categorical=("plan",), continuous=("mins", "calls")
    )


@pytest.fixture(scope="session")
def subscribers(spark, medium_tables):
    """Usable subscriber records from the medium dataset, materialized as Parquet."""
    return materialize_parquet(read_usable_subscribers(spark, medium_tables))


@pytest.fixture(scope="session")
def churn_data(subscribers):
    """Subscriber data prepared and split for modelling, with raw predictor columns alongside the features."""
    roles = subscriber_roles()
    return prepare(subscribers, roles, keep=roles.predictors)
