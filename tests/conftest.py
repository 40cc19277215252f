"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable. Run outputs go under the session's checkpoint directory, or a fresh temporary folder
when none is configured.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


# The time that the expected results in loadwright/sql stand for.
os.environ["LOADWRIGHT_RUN_TIME"] = "2026-02-01T02:00:00"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("loadwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # No shared folder configured: run outputs go to a fresh local one.
        session.conf.set("loadwright.work.dir", tempfile.mkdtemp(prefix="loadwright-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
