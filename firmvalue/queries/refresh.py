"""Queries for vendor revisions and new releases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmvalue.audits.drift import attribute_drift
from firmvalue.operators.revisions import build_version_history
from firmvalue.plans import refresh
from firmvalue.plans.build import Build
from firmvalue.sources.catalog import Folder
from firmvalue.sources.stored import overwrite_table
from firmvalue.sources.workspace import scratch_folder


def apply_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vendor revisions into a stored copy of the monthly feed and return the result.

    Keeps the feed up to date without a full reload.
    """
    source = Folder(spark, data_dir)
    quotes = source.table("monthly_quotes")
    revisions = source.table("quote_revisions")
    return refresh.merge_revisions(quotes, revisions, scratch_folder(spark))


def quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full version history of the revised quotes.

    Supports point-in-time quote lookups.
    """
    source = Folder(spark, data_dir)
    history = build_version_history(
        source.table("monthly_quotes"), source.table("quote_revisions")
    )
    return overwrite_table(history, f"{scratch_folder(spark)}/quote_versions")


def rebuild_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company-year's excess value before and after the revisions.

    Unrevised companies are also affected because the market benchmark changes.
    """
    return refresh.rebuild_after_revisions(
        Folder(spark, data_dir), scratch_folder(spark)
    )


def replicate_earlier_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company-year table as of 2025-05-15, ignoring later revisions.

    Separates data changes from methodology changes.
    """
    return Build.from_source(
        refresh.RevisedSource(Folder(spark, data_dir), until=datetime(2025, 5, 15))
    ).company_years


def attribute_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company-year's drift after the revisions by cause.

    Explains why a published figure changed.
    """
    source = Folder(spark, data_dir)
    return attribute_drift(
        Build.from_source(source, labels=()),
        Build.from_source(refresh.RevisedSource(source), labels=()),
    )


def merge_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rebuilt years from 2020 onwards into a stored copy of the published release.

    Extends a release while leaving earlier, already cited years unchanged.
    """
    source = Folder(spark, data_dir)
    rebuilt = Build.from_source(source).company_years
    return refresh.merge_release(
        source.table("published_years"), rebuilt, scratch_folder(spark), from_year=2020
    )
