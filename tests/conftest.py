"""Shared Spark session and helpers for the test-suite.

The session deliberately runs in a non-UTC time zone: every result must be the same
whatever the session zone is, since all times are naive UTC.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("loyalmix-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="loyalmix-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir() -> str:
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="loyalmix-test-")
