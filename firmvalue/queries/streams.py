"""Queries that backfill a streaming job from a stored table in micro-batches and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue.sources.catalog import Folder
from firmvalue.sources.workspace import scratch_folder
from firmvalue.streaming.arrivals import replay
from firmvalue.streaming.jobs import STREAM_JOBS


def _backfill(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = STREAM_JOBS[name]
    source = Folder(spark, data_dir)
    work_dir = scratch_folder(spark)
    job.run(replay(source, job.arriving, f"{work_dir}/inbox"), source, work_dir)
    return job.read(spark, work_dir)


def stream_stage_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the global feed's deduplicated month-end quotes with company details.

    Staging files as they arrive spreads the extract workload over the month.
    """
    return _backfill(spark, data_dir, "month_ends")


def stream_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every revised quote.

    Handles late, duplicate and out-of-order revisions.
    """
    return _backfill(spark, data_dir, "revisions")


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily feed into split-adjusted monthly price bars for each issue.

    Provides monthly prices that do not depend on the month-end flag.
    """
    return _backfill(spark, data_dir, "monthly_bars")


def stream_issue_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional USD returns for every issue in the monthly feed.

    The returns are available before the next full build and are corrected as late quotes arrive.
    """
    return _backfill(spark, data_dir, "issue_returns")


def stream_size_floor_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which companies in the daily feed have reached the size threshold, and when.

    A new entry signals that a full rebuild is needed.
    """
    return _backfill(spark, data_dir, "size_floor_entries")
