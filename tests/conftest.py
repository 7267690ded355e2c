"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from staysight.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="staysight-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        8,
        checkpoint_dir=f"{scratch}/checkpoints",
        settings={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield session
    session.stop()
