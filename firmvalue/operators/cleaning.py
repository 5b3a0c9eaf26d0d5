"""Union the staged feeds, filter out unusable quotes and convert the rest to USD."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import BuildConfig
from firmvalue.functions.numbers import all_at_least
from firmvalue.functions.periods import is_within, month_of
from firmvalue.operators.tables import union_all
from firmvalue.schemas import Feed

QUOTED_COLUMNS = (*schemas.QUOTE_KEY, "feed", "ajex", "curcd", "prcc", "trf", "csho")
CONFORMED_COLUMNS = (*QUOTED_COLUMNS, *schemas.COMPANY_LABELS)


def conform_feed(quotes: DataFrame, feed: Feed) -> DataFrame:
    """Rename a feed's columns to the common schema and tag each row with its source ``feed``."""
    renamed = quotes.withColumnsRenamed(
        {source: target for target, source in feed.column_for.items()}
    )
    return renamed.withColumn("feed", F.lit(feed.name))


def union_feeds(
    staged: Mapping[str, DataFrame], columns: Sequence[str] = CONFORMED_COLUMNS
) -> DataFrame:
    """Union the conformed ``columns`` of both staged feeds without deduplicating."""
    return union_all(
        conform_feed(staged[feed.name], feed).selectExpr(*columns)
        for feed in schemas.FEEDS
    )


def is_in_values(name: str, values: Iterable[str]) -> Column:
    """Return whether a column's value is in ``values``. A null input yields false rather than null."""
    return F.coalesce(F.col(name).isin(*values), F.lit(False))


def cleaning_rules(config: BuildConfig) -> dict[str, Column]:
    """Return the predicates that a conformed quote must satisfy, keyed by rejection reason."""
    numeric_columns = ("prcc", "ajex", "trf", "csho")
    return {
        "excluded_company": ~is_in_values("gvkey", config.excluded_companies),
        "excluded_country": ~is_in_values("loc", config.excluded_countries),
        "incomplete": F.expr(
            " AND ".join(
                f"{name} IS NOT NULL AND NOT isnan({name})" for name in numeric_columns
            )
        ),
        "below_floor": all_at_least(config.precision_floor, "prcc", "ajex", "trf"),
        "outside_years": is_within(config.dates),
    }


def is_usable(config: BuildConfig) -> Column:
    """Return whether a conformed quote passes every cleaning rule."""
    return reduce(and_, cleaning_rules(config).values())


def split_rules(config: BuildConfig) -> tuple[Column, Column]:
    """Split :func:`is_usable` into a predicate on quotes without company details and one on company master rows."""
    rules = cleaning_rules(config)
    company_predicate = rules.pop("excluded_company") & rules.pop("excluded_country")
    return reduce(and_, rules.values()), company_predicate


def market_cap(rate_column: str) -> Column:
    """Return the issue's market cap in billions of USD at the exchange rate in ``rate_column``."""
    return F.expr(f"prcc / {rate_column} * csho / 1e9")


def add_usd_values(quotes: DataFrame) -> DataFrame:
    """Add ``month`` and, at the ``usdconv`` exchange rate, the USD price ``prc``, market cap ``mcend`` and ``adj``.

    ``adj`` is the USD price adjusted for splits and reinvested dividends, so its ratios are total returns.
    """
    return quotes.withColumns(
        {
            "month": month_of(),
            "prc": F.expr("prcc / usdconv"),
            "mcend": market_cap("usdconv"),
            "adj": F.expr("prcc / usdconv * trf / ajex"),
        }
    )


def add_usd_values_from_rate_range(quotes: DataFrame) -> DataFrame:
    """Add USD values from the lowest and highest rate of each quote's date, equivalent to converting at every rate.

    USD values use the rate that gives the smallest market cap, since deduplicating to one quote per month keeps that
    row. ``peak`` is the largest market cap at any of the rates, used by the size screen.
    """
    return add_usd_values(
        quotes.withColumns(
            {
                "usdconv": F.expr("IF(csho < 0, lowest, highest)"),
                "peak": F.greatest(market_cap("lowest"), market_cap("highest")),
            }
        )
    )
