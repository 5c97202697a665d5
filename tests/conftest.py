"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from listpanel import Store, build_session
from listpanel.operators.skew import CELL_ROWS_SETTING
from listpanel.session import settings
from tests.unruly_data import write_edge_case_dataset


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def unruly_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("unruly")
    write_edge_case_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "state"))


@pytest.fixture
def tiny_cells(spark: SparkSession) -> Iterator[None]:
    """Exercise skew handling by treating nearly every key as hot and disabling auto-broadcast."""
    with settings(
        spark, {CELL_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
