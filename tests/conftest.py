"""Shared fixtures for the Spark session, test data directories and scratch tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loadbay.operators import joins
from loadbay.runtime import start_session
from loadbay.sources.catalog import create_scratch_table_name
from tests.odd_rows import write_empty_datasets, write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, so unintended timestamp shifts fail tests.

    Python workers cannot import the library from the working directory, mimicking a cluster where it is not installed.
    """
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("loadbay tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark) -> str:
    """Return the qualified name of a table that does not exist yet."""
    return create_scratch_table_name(spark, "target")


@pytest.fixture
def nothing_is_broadcast(monkeypatch):
    """Force every lookup join to use the non-broadcast code path."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
