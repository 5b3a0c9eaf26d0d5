"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firmvalue import Build, Folder, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Reduce planning and bookkeeping overhead, which dominates the runtime on tiny tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        **dict.fromkeys(
            [
                "spark.sql.ui.retainedExecutions",
                "spark.ui.retainedJobs",
                "spark.ui.retainedStages",
            ],
            "20",
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = create_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(spark, data_root) -> Folder:
    return Folder(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Folder:
    return Folder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, data_root) -> Folder:
    return Folder(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def sample_build(sample) -> Build:
    return Build.from_source(sample)


@pytest.fixture
def configure(spark):
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Simulate large-input query plans by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def small_skew_counts(at_scale, configure):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{key}": "10k" for key in size_keys})
