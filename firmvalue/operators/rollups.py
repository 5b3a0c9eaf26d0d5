"""Annual and lifetime company aggregates of the monthly panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.aggregates import earliest_values, latest_values, precise_sum
from firmvalue.functions.periods import year_of
from firmvalue.operators.ranking import number_rows


def _period_aggregates(df: DataFrame, order: str) -> list[Column]:
    """Build aggregates for a period's latest labels (if present), total performance and opening and closing caps."""
    label_cols = [
        name
        for name in (*schemas.COMPANY_LABELS, schemas.LABEL_ID)
        if name in df.columns
    ]
    return [
        *latest_values(order, *label_cols),
        precise_sum("xval").alias("xval"),
        precise_sum("ler").alias("ler"),
        *earliest_values(order, "mcbeg"),
        *latest_values(order, "mcend"),
    ]


def company_years(panel: DataFrame) -> DataFrame:
    """Aggregate the panel to one row per company and year. ``nmo`` is the number of months aggregated."""
    by_year = panel.groupBy("gvkey", year_of().alias("year"))
    return by_year.agg(*_period_aggregates(panel, "month"), F.expr("count(*) AS nmo"))


def aggregate_company_lifetimes(years: DataFrame) -> DataFrame:
    """Aggregate each company across all years and add its annualised excess return ``er``.

    The return is annualised over ``last_year - first_year``, so it is null for a company with only one year.
    """
    lifetimes = years.groupBy("gvkey").agg(
        *_period_aggregates(years, "year"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("sum(nmo) AS nmo"),
    )
    return lifetimes.withColumn(
        "er", F.expr("expm1(try_divide(ler, last_year - first_year))")
    )


def rank_companies(lifetimes: DataFrame) -> DataFrame:
    """Add the 1-based ``value_rank`` by descending ``xval`` then ``gvkey``, and the running total ``cum_xval``."""
    ranked = number_rows(
        lifetimes, by=(), order=[F.desc_nulls_last("xval"), "gvkey"], amount="xval"
    )
    return ranked.selectExpr(
        *lifetimes.columns, "running_total AS cum_xval", "place AS value_rank"
    )
