"""Helpers for parallelism and cluster utilisation."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_SCAN_TASKS_PER_CORE = 4


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` into exactly ``spark.sql.shuffle.partitions`` partitions before a compute-heavy step.

    Without an explicit count, adaptive query execution would coalesce the partitions based on input size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The settings are visible to other threads that share the session, so they must only affect performance.
    """
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that splits file scans into several tasks per core, if the files are large enough.

    Spark targets one task per core by default. Quotes compress to a few bytes per row, so those tasks are long, and a
    single straggler leaves all other cores idle.
    """
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return fallback_settings(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
