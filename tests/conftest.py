"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample warehouses."""

import logging
import os
import uuid
from pathlib import Path

import pytest

from tablecheck import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session configured to expose bugs: small, uncoalesced partitions and a time zone with DST."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("tablecheck-tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    logging.getLogger("SQLQueryContextLogger").disabled = True
    yield session
    session.stop()


@pytest.fixture
def database(spark) -> str:
    """Create an empty database in the session catalog and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Create a synthetic warehouse with many nulls, ties, duplicates and hot keys."""
    return made_up.write_edge_case_warehouse(
        small_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Create a warehouse with checks configured and empty target and log tables."""
    return made_up.write_empty_warehouse(small_dir, tmp_path_factory.mktemp("empty"))
