"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerkit-tests-")
    session = build_session(
        master="local[8]", app_name="ledgerkit-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    candidate = os.path.join(data_root, "odd")
    return candidate if os.path.isdir(candidate) else path
