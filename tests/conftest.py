"""Shared fixtures: one local Spark session per test run, a fresh workspace folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A folder of input tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    workspace = tempfile.mkdtemp(prefix="ltvforge-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ltvforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ltvforge.workspace", workspace)
        .config("spark.checkpoint.dir", os.path.join(workspace, "_checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
