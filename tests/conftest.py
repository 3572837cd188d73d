"""Shared fixtures: a local session and the folder of landed test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from roadpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "roadpulse-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="roadpulse-tests-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def smoke_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
