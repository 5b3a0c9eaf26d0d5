"""Leaderboard queries over the published company-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.config import COMPANIES, COUNTRIES, SECTORS, BoardQuery
from firmvalue.operators import boards, labels
from firmvalue.plans.reports import labelled_years, run_from_feeds
from firmvalue.sources.catalog import Folder
from firmvalue.sources.workspace import scratch_folder

_REPORT_ROWS = 100
# Match all names, names containing "ll", and names in which a later word has the same initial as the first.
_STANDING_SEARCHES = ("", r"(l)\1", r"^(.).* \1")


def label_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sector and country labels to the published company-years.

    Reports filter and group by these labels.
    """
    return labelled_years(Folder(spark, data_dir))


def _build_board(spark: SparkSession, data_dir: str, query: BoardQuery) -> DataFrame:
    return boards.leaderboard(label_company_years(spark, data_dir), query)


def _build_report(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return boards.format_report_table(
        _build_board(spark, data_dir, BoardQuery(view, max_rows=_REPORT_ROWS)), view
    )


def board_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted sector, country and year filter options for a leaderboard.

    A front end uses them to populate its controls.
    """
    return labels.board_choices(label_company_years(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 companies over the latest 20 years.

    IDs that share a name are aggregated, so a relisted company appears once.
    """
    return _build_board(spark, data_dir, BoardQuery(COMPANIES))


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 countries over the latest 20 years.

    Each company's total is attributed to its country in its latest year.
    """
    return _build_board(spark, data_dir, BoardQuery(COUNTRIES))


def sector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 10 sectors over the latest 20 years.

    Each company's total is attributed to its sector in its latest year.
    """
    return _build_board(spark, data_dir, BoardQuery(SECTORS))


def survivor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of companies active in both the first and last year of the period.

    This compares companies over the same time span.
    """
    return _build_board(
        spark, data_dir, BoardQuery(active_in_first_year=True, active_in_last_year=True)
    )


def answer_board_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leaderboard for every saved request.

    All requests are computed in a single pass over the data, regardless of their periods, filters and searches.
    """
    source = Folder(spark, data_dir)
    return boards.build_requested_leaderboards(
        labelled_years(source), source.table("board_requests")
    )


def company_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies matching each saved search, with their overall, country and sector ranks.

    Provides ranks for companies that fall outside the leaderboard row limits.
    """
    source = Folder(spark, data_dir)
    default_searches = spark.tvf.explode(F.lit(list(_STANDING_SEARCHES)))
    searches = (
        source.table("board_requests").select("search_text").union(default_searches)
    )
    return boards.match_searches(
        boards.compute_standings(labelled_years(source)), searches
    )


def company_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 and bottom 50 companies, sorted and rounded for display.

    The result can be printed without further formatting.
    """
    return _build_report(spark, data_dir, COMPANIES)


def country_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 countries with their company counts, sorted and rounded for display.

    The counts show whether a result is broad-based or driven by a few companies.
    """
    return _build_report(spark, data_dir, COUNTRIES)


def sector_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 sectors with their company counts, sorted and rounded for display.

    The counts show whether a result is broad-based or driven by a few companies.
    """
    return _build_report(spark, data_dir, SECTORS)


def company_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the company leaderboard into chart panels and bars.

    A plotting tool can render the result without sorting it.
    """
    return boards.build_chart_series(company_leaderboard(spark, data_dir))


def feeds_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable end-to-end pipeline from the raw feeds and return all three leaderboards.

    This is the only job that needs scheduling when new vendor data arrives.
    """
    return run_from_feeds(Folder(spark, data_dir), scratch_folder(spark))
