import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clickstrata-test-checkpoint-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickstrata-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickstrata-test-")


def log_frame(spark, texts, upload="table_1"):
    """Log lines (upload_id, line_no, line_text) numbered from 1; every line
    handed to it is made up for the tests, broken ones included."""
    rows = [(upload, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "upload_id string, line_no bigint, line_text string")


def line(host, url, method="GET"):
    return f"{host}\t-\t2026-03-01 00:00:00\t{method}\t{url}\t200\t10"
