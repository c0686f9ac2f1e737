"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from balancete.session import build_session


def _data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table folders", 2)
    return value


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="balancete-tests-")
    session = build_session(
        "local[8]",
        app_name="balancete-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="balancete-scratch-")


def table_folders(data_dir: str, names=("sf0.001", "odd")) -> list[str]:
    """Existing folders among ``names``; ``odd`` sits beside the sf* folders."""
    found = []
    for name in names:
        for candidate in (os.path.join(data_dir, name), os.path.join(os.path.dirname(data_dir.rstrip("/")), name)):
            if os.path.isdir(candidate):
                found.append(candidate)
                break
    return found
