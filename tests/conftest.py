"""Shared pytest fixtures for Spark sessions and data directories."""

import os

import pytest

from holdfast.operators.timeline import SLICE_ROWS_SETTING
from holdfast.session import build_session, clone_session
from holdfast.sources.tables import Outputs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.ui.retainedJobs": "1",
        "spark.ui.retainedStages": "1",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_with(spark):
    """Return a factory that clones the session with config overrides."""
    return lambda overrides: clone_session(spark, overrides)


@pytest.fixture(scope="session")
def slicing_spark(spark_with):
    """Return a session that treats every key as hot, in a time zone where DST starts within the test data."""
    return spark_with(
        {SLICE_ROWS_SETTING: "3", "spark.sql.session.timeZone": "America/New_York"}
    )


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_spark(request, spark, slicing_spark):
    return spark if request.param == "whole keys" else slicing_spark


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as 0.01, to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))
