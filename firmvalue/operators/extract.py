"""Filters and projections for staging. Predicates are simple comparisons, so they push down to Parquet and JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import DateRange
from firmvalue.functions.numbers import nan_to_null
from firmvalue.functions.periods import is_within
from firmvalue.functions.text import equals_exactly, tidy_text
from firmvalue.schemas import Feed


def normalise_values(df: DataFrame) -> DataFrame:
    """Convert missing values to null and trim strings, matching a staging round trip. Key columns are unchanged."""
    cleaners = {"string": tidy_text, "double": nan_to_null}
    return df.withColumns(
        {
            name: cleaners[dtype](name)
            for name, dtype in df.dtypes
            if dtype in cleaners and name not in schemas.QUOTE_KEY
        }
    )


def should_extract(feed: Feed, date_range: DateRange) -> Column:
    """Build the predicate that selects raw quotes for staging. A missing value in a tested column excludes the row."""
    predicate = is_within(date_range)
    for name, value in feed.required_flags.items():
        predicate &= (
            equals_exactly(name, value)
            if isinstance(value, str)
            else F.col(name) == value
        )
    if feed.requires_shares:
        shares = F.col(feed.column_for["csho"])
        predicate &= (shares > 0) & ~F.isnan(shares)
    return predicate


def extract_quotes(
    raw_quotes: DataFrame, feed: Feed, date_range: DateRange
) -> DataFrame:
    """Return the feed's month-end quotes for ordinary issues within ``date_range``, without the filter flag columns."""
    return raw_quotes.filter(should_extract(feed, date_range)).select(*feed.extracted)


def extract_companies(company_master: DataFrame) -> DataFrame:
    """Select and normalise each company's id, name, industry, country and ownership code."""
    return normalise_values(company_master.select(*schemas.COMPANY_MASTER))


def extract_fx(rates: DataFrame) -> DataFrame:
    """Select and normalise the full exchange rate history."""
    return normalise_values(rates.select(*schemas.FX_RATES))


def attach_company(
    quotes: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join current company attributes to each quote. By default, quotes with no matching company are dropped.

    There is no broadcast hint because the company master grows with the feed. Spark picks the join strategy by size
    and splits skewed keys if it shuffles.
    """
    return quotes.join(companies, "gvkey", how)


def subset_company_years(
    company_years: DataFrame,
    years: tuple[int, int] | None = None,
    loc: str | None = None,
    industries: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter by inclusive year range, country code and half-open industry code range. ``None`` disables a filter."""
    if years is not None:
        company_years = company_years.filter(F.col("year").between(*years))
    if loc is not None:
        company_years = company_years.filter(equals_exactly("loc", loc))
    if industries is not None:
        company_years = company_years.filter(
            (F.col("gsubind") >= industries[0]) & (F.col("gsubind") < industries[1])
        )
    return company_years
