"""Shared fixtures for the Spark session and the sample data directory."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbline.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # These three settings only reduce per-query overhead, which dominates on tiny tables.
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Four cores, with up to two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            default_settings(spark, {key: value})
        )


@pytest.fixture
def many_tasks(
    spark: SparkSession, settings: Callable[[str, str], None]
) -> SparkSession:
    """Return the session with AQE partition coalescing disabled, so small inputs use all shuffle partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory that contains the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])
