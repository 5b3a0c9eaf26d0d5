"""Build leaderboards from stored company-years or end to end from the raw feeds."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from firmvalue.config import BoardQuery, BuildConfig
from firmvalue.operators.boards import build_all_leaderboards
from firmvalue.operators.labels import RETIRED_GROUPS, label_company_years
from firmvalue.plans import publishing, staging
from firmvalue.plans.build import TotalsBuild
from firmvalue.sources import files, filesystem
from firmvalue.sources.catalog import Source

_log = logging.getLogger(__name__)


def labelled_years(
    source: Source,
    company_years: DataFrame | None = None,
    retired: Mapping[int, str] = RETIRED_GROUPS,
) -> DataFrame:
    """Join the source's sector and country labels to company-years, producing the base table for all reports.

    ``company_years`` defaults to the published table. ``retired`` overrides the sector lookup by industry group.
    """
    df = source.table("published_years") if company_years is None else company_years
    return label_company_years(
        df, source.table("sectors"), source.table("countries"), retired
    )


def run_from_feeds(
    source: Source,
    run_folder: str,
    config: BuildConfig = BuildConfig(),
    query: BoardQuery = BoardQuery(),
    fmt: str = files.PARQUET,
    retired: Mapping[int, str] = RETIRED_GROUPS,
) -> DataFrame:
    """Stage, build and publish in ``run_folder``, then return all three leaderboard views for ``query``.

    Each step reads the previous step's files. A rerun in the same folder skips only the steps that completed on
    identical input files, so it never reports stale results or mixes vendor deliveries. Database sources have no
    change detection and are always re-extracted.
    """
    spark = source.spark
    staged_folder = f"{run_folder}/staged"
    _pin_run_settings(spark, run_folder, settings=(source, config, fmt))
    published = publishing.published_table(spark, run_folder)
    origin = source.fingerprint(staging.SOURCE_TABLES)
    if published.is_from(origin):
        _log.info(
            "reporting on the table that an earlier start published in %s", run_folder
        )
    else:
        stale_datasets = staging.find_stale_datasets(spark, staged_folder, origin)
        staging.stage_sources(
            source, staged_folder, config.dates, stale_datasets, fmt, origin=origin
        )
        build = TotalsBuild.from_staged(
            staging.read_staged(spark, staged_folder), config
        )
        publishing.publish(build.company_years, run_folder, fmt, origin)
    return build_all_leaderboards(
        labelled_years(source, published.read(), retired), query
    )


def _pin_run_settings(spark: SparkSession, run_folder: str, settings: tuple) -> None:
    """Pin a folder to its first run's settings so that a restart cannot reuse results built with different ones."""
    marker = f"{run_folder}/_settings-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"
    if not filesystem.exists(spark, marker):
        if filesystem.glob(spark, f"{run_folder}/_settings-*"):
            raise ValueError(
                f"{run_folder} belongs to a run with other settings; choose a new folder"
            )
        filesystem.touch(spark, marker)
