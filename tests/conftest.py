"""Shared fixtures: one local Spark session and DuckDB views over the same
Parquet tables. The folder holding sf0.001, sf0.01 and sf0.1 comes from
TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(
        "local[4]",
        app_name="tessera-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    from tests.compare import duck_views

    return duck_views(sf_dir)
