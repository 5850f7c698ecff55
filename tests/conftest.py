"""Shared Spark session and data-folder fixtures for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from patronage.session import OUTPUT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="patronage-test-")
    session = build_session("patronage-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(OUTPUT_CONF, work)
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
