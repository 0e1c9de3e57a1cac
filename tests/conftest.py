"""Shared Spark session and test-data location.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; tests that read
those tables are skipped when it is not set.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from rowtide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        app_name="rowtide-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
              "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
