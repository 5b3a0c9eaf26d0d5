"""Audits of the exchange rates and of the quotes that depend on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.config import EXCLUDED_COUNTRIES
from firmvalue.operators.cleaning import is_in_values
from firmvalue.operators.fx import RATE_KEY, daily_usd_rates
from firmvalue.operators.returns import add_lag_columns
from firmvalue.sources.workspace import broadcast_if_small, checkpoint


def find_fx_rate_gaps(quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Find date ranges in which a currency in use has no USD rate, and count the conformed quotes affected."""
    currency_quotes = quotes.filter("curcd IS NOT NULL")
    date_spine = currency_quotes.groupBy("curcd").agg(
        F.expr("explode(sequence(min(datadate), max(datadate))) AS datadate")
    )
    # Gaps and islands: the date minus its row number is constant over consecutive days, so it identifies the gap.
    gap_id = F.expr(
        "date_sub(datadate, row_number() OVER (PARTITION BY curcd ORDER BY datadate))"
    )
    missing_days = checkpoint(
        date_spine.join(daily_usd_rates(fx), RATE_KEY, "left_anti").withColumn(
            "run", gap_id
        )
    )
    gaps = missing_days.groupBy("curcd", "run").agg(
        F.expr("min(datadate) AS first_day"),
        F.expr("max(datadate) AS last_day"),
        F.expr("CAST(count(*) AS INT) AS n_days"),
    )
    affected_counts = (
        currency_quotes.join(broadcast_if_small(missing_days), RATE_KEY)
        .groupBy("curcd", "run")
        .agg(
            F.expr("count(*) AS n_quotes"),
            F.expr("count(DISTINCT gvkey) AS n_companies"),
        )
    )
    return (
        gaps.join(affected_counts, ["curcd", "run"], "left")
        .fillna(0, ["n_quotes", "n_companies"])
        .drop("run")
    )


def find_currency_collapses(
    quotes: DataFrame,
    fx: DataFrame,
    min_factor: float = 2.0,
    excluded_countries: Iterable[str] = EXCLUDED_COUNTRIES,
) -> DataFrame:
    """Find exclusion list candidates: countries with companies quoted in a currency that collapsed within a year.

    ``factor`` is the year-end price of a dollar divided by its price at the previous year-end. ``excluded`` flags
    countries that are already on the list.
    """
    year = F.year("datadate").alias("year")
    year_end_rates = (
        daily_usd_rates(fx)
        .groupBy("curcd", year)
        .agg(F.expr("max_by(usdconv, datadate) AS rate"))
    )
    collapses = (
        add_lag_columns(year_end_rates, ["curcd"], "year", ("year", "rate"))
        .filter("prev_year = year - 1")
        .selectExpr("curcd", "year", "rate / prev_rate AS factor")
        .filter(F.col("factor") >= min_factor)
    )
    return (
        quotes.select("curcd", year, "loc", "gvkey")
        .join(broadcast_if_small(collapses), ["curcd", "year"])
        .groupBy("curcd", "year", "loc", "factor")
        .agg(F.expr("count(DISTINCT gvkey) AS n_companies"))
        .withColumn("excluded", is_in_values("loc", excluded_countries))
    )
