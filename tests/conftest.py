"""Shared fixtures: a local Spark session and the folder of sample tables.

The sample tables live in the folder named by the TEST_DATA_DIR environment variable,
which holds sf0.001, sf0.01, sf0.1 and odd (a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="riskflow-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def data_dir(request) -> str:
    return os.path.join(DATA_ROOT, request.param)
