"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR; tests
that need it are skipped when it is unset.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tamiz-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables in the test data")
    return folder


@pytest.fixture()
def out_dir(spark):
    from tamiz.session import work_folder

    return work_folder(spark, "test")
