"""Shared fixtures for the Spark session and the input datasets."""

import os
from pathlib import Path

import pytest

from postlens.session import build_session
from tests.tables import Tables, make_uniform_rows, make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Tables:
    return Tables(str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def medium(data_root) -> Tables:
    return Tables(str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def alike(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("alike"), **make_uniform_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd", "small"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)
