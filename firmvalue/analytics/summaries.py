"""Summaries of the labelled company-years by year, country and sector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import precise_sum
from firmvalue.operators.labels import RETIRED_GROUPS, relabelled_sector, report_period

_DIMENSIONS = ("year", "country", "sector")


def country_sector_cube(labelled: DataFrame) -> DataFrame:
    """Aggregate value created and destroyed by year, country and sector, including all subtotals.

    ``grain`` holds the initials of the grouping dimensions, or 'all', to distinguish a subtotal from a null sector.
    """
    initials = F.concat(
        *(F.when(F.grouping(dim) == 0, dim[0]).otherwise("") for dim in _DIMENSIONS)
    )
    totals = labelled.cube(*_DIMENSIONS).agg(
        F.when(initials == "", "all").otherwise(initials).alias("grain"),
        F.expr("sum(greatest(xval, 0)) AS created"),
        F.expr("sum(least(xval, 0)) AS destroyed"),
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT gvkey) AS nco"),
    )
    return totals.select("grain", *_DIMENSIONS, "created", "destroyed", "n_rows", "nco")


def estimate_value_quantiles(
    labelled: DataFrame,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate ``xval`` percentiles per year and sector, and per year over ``all_sectors``, with mergeable sketches.

    ``xval_at`` is an actual value from the group, with a rank error of at most about ``rank_error`` times group size.
    """
    approx_percentiles = F.percentile_approx(
        "xval", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    group_stats = labelled.groupingSets(
        [["year", "sector"], ["year"]], "year", "sector"
    ).agg(
        (F.grouping("sector") == 1).alias("all_sectors"),
        F.expr("count(*) AS n_rows"),
        approx_percentiles.alias("values"),
    )
    exploded = group_stats.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(percents)), "values")).alias(
            "pct", "xval_at"
        ),
    )
    return exploded.select("year", "all_sectors", "sector", "pct", "n_rows", "xval_at")


def sector_value_bridge(
    labelled: DataFrame,
    years: tuple[int, int] | None = None,
    retired: Mapping[int, str] = RETIRED_GROUPS,
) -> DataFrame:
    """Reconcile a period's value between the lookup table's sectors and the sectors shown on the leaderboard.

    ``labelled`` must have no sector relabelling applied. ``cause`` is 'moved' if the company ended the period in
    another sector, otherwise 'relabelled' if its industry group is in ``retired``, otherwise 'unchanged'.
    """
    cause_expr = (
        "CASE WHEN own IS DISTINCT FROM to_sector THEN 'moved'"
        " WHEN sector IS DISTINCT FROM to_sector THEN 'relabelled' ELSE 'unchanged' END AS cause"
    )
    return (
        labelled.filter(F.col("year").between(*report_period(labelled, years)))
        .withColumn("own", relabelled_sector(retired))
        .withColumn(
            "to_sector",
            F.expr("first(own) OVER (PARTITION BY gvkey ORDER BY year DESC)"),
        )
        .groupBy(F.col("sector").alias("from_sector"), "to_sector", F.expr(cause_expr))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT gvkey) AS nco"),
            precise_sum("xval").alias("xval"),
        )
    )
