"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 copies of the tables comes
from the TEST_DATA_DIR environment variable.
"""

import os
import sys
import tempfile
from datetime import datetime, timezone

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from ratepress.session import build_session
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratepress-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture
def tables(spark):
    """Build (payloads, publishers, windows) DataFrames from literal rows."""
    from ratepress import schemas

    def make(payload_rows, publisher_rows, window_rows=()):
        p = spark.createDataFrame(list(payload_rows), schemas.PAYLOADS)
        pub = spark.createDataFrame(list(publisher_rows), schemas.PUBLISHERS)
        w = spark.createDataFrame([(i + 1, s, a, datetime(a.year, a.month, a.day, 14, tzinfo=timezone.utc))
                                   for i, (s, a) in enumerate(window_rows)], schemas.WINDOWS)
        return p, pub, w
    return make
