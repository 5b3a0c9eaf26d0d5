"""Sector and country labels, and leaderboard filter options."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.config import ALL, DEFAULT_PERIOD_YEARS
from firmvalue.functions.aggregates import precise_sum
from firmvalue.functions.numbers import industry_group
from firmvalue.operators.tables import union_all
from firmvalue.sources.workspace import broadcast_if_small

NOT_RECORDED = "Not recorded"
UNRECORDED_GROUP = 9999
# Retired GICS industry groups, mapped to their successor sectors.
RETIRED_GROUPS = {2540: "Media & Entertainment", 4040: "Real Estate"}


def _deduplicate_lookup(lookup: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Keep the max label per code. Manually maintained lookups have duplicate codes that would double-count in joins."""
    return broadcast_if_small(
        lookup.groupBy(code_col).agg(F.max(label_col).alias(label_col))
    )


def relabelled_sector(retired_groups: Mapping[int, str]) -> Column:
    """Return ``sector``, using 'Not recorded' for a null industry code and the successor for a retired ``gics4d``."""
    sector = F.when(F.isnull("gsubind"), NOT_RECORDED)
    for group_code, successor in retired_groups.items():
        sector = sector.when(F.col("gics4d") == group_code, successor)
    return sector.otherwise(F.col("sector"))


def label_company_years(
    company_years: DataFrame,
    sectors: DataFrame,
    countries: DataFrame,
    retired_groups: Mapping[int, str] = RETIRED_GROUPS,
) -> DataFrame:
    """Add the industry group ``gics4d``, its ``sector`` and the ``country``, preserving the row count.

    A company without an industry code is labelled 'Not recorded'. A code missing from the lookup gives a null sector
    instead, so that gaps in the lookup stay visible. Any country without a label is 'Not recorded'.
    """
    return (
        company_years.withColumn("gics4d", industry_group())
        .join(_deduplicate_lookup(sectors, "gics4d", "sector"), "gics4d", "left")
        .join(_deduplicate_lookup(countries, "loc", "country"), "loc", "left")
        .select(
            *company_years.columns,
            F.coalesce("gics4d", F.lit(UNRECORDED_GROUP)).alias("gics4d"),
            relabelled_sector(retired_groups).alias("sector"),
            F.coalesce("country", F.lit(NOT_RECORDED)).alias("country"),
        )
    )


def year_bounds(
    company_years: DataFrame, period_years: int = DEFAULT_PERIOD_YEARS
) -> DataFrame:
    """Return one row with ``first_year``, ``last_year`` and ``default_from``, the start of the last ``period_years``."""
    return company_years.selectExpr(
        "min(year) AS first_year",
        "max(year) AS last_year",
        f"greatest(min(year), max(year) - {period_years - 1:d}) AS default_from",
    )


def report_period(
    company_years: DataFrame, years: tuple[int, int] | None
) -> tuple[int, int]:
    """Return the given first and last year, defaulting to the latest twenty years in the data."""
    return years or tuple(
        year_bounds(company_years).select("default_from", "last_year").first()
    )


def _build_choices(options: DataFrame, facet: str, order_by: str) -> DataFrame:
    """Number the options and add 'All' at position 0. The unpartitioned window has only one row per lookup label."""
    position = f"row_number() OVER (ORDER BY {order_by} NULLS LAST, {facet} NULLS LAST)"
    all_option = options.sparkSession.sql(
        "SELECT ? AS facet, 0 AS position, ? AS choice", args=[facet, ALL]
    )
    return all_option.union(options.selectExpr(f"'{facet}'", position, facet))


def sector_choices(labelled: DataFrame) -> DataFrame:
    """Return the distinct sectors ordered by code. A sector with several codes uses its last by ``gvkey, year``."""
    sectors = labelled.groupBy("sector").agg(
        F.expr("max_by(gics4d, struct(gvkey, year)) AS code")
    )
    return _build_choices(sectors, "sector", "code")


def country_choices(labelled: DataFrame) -> DataFrame:
    """Return the distinct countries in descending order of closing market cap summed over all years."""
    return _build_choices(
        labelled.groupBy("country").agg(precise_sum("mcend").alias("cap")),
        "country",
        "cap DESC",
    )


def year_choices(company_years: DataFrame) -> DataFrame:
    """Return the first and last year of the available range and of the default period."""
    bounds = year_bounds(company_years).selectExpr(
        "stack(4, 'year_range', 0, first_year, 'year_range', 1, last_year,"
        " 'default_period', 0, default_from, 'default_period', 1, last_year) AS (facet, position, choice)"
    )
    return bounds.withColumn("choice", F.col("choice").cast("string"))


def board_choices(labelled: DataFrame) -> DataFrame:
    """Return all leaderboard filter options as ``facet, position, choice``."""
    return union_all(
        [sector_choices(labelled), country_choices(labelled), year_choices(labelled)]
    )
