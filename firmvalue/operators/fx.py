"""USD exchange rates. The vendor quotes every currency, including USD, against its own base currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.functions.numbers import nan_to_null
from firmvalue.sources.workspace import broadcast_if_small

USD = "USD"
RATE_KEY = ["curcd", "datadate"]


def _clean_base_rates(fx: DataFrame) -> DataFrame:
    """Return the vendor rates, replacing any rate that is not positive and finite with null."""
    is_valid = "exratd > 0 AND exratd < double('infinity')"
    return fx.selectExpr(
        "tocurd AS curcd", "datadate", f"IF({is_valid}, exratd, NULL) AS rate"
    )


def _usd_value_on_date(col_name: str) -> Column:
    """Return ``col_name`` from the USD row for the same date. Assumes one row per currency and date."""
    return F.expr(
        f"max(IF(curcd = '{USD}', {col_name}, NULL)) OVER (PARTITION BY datadate)"
    )


def usd_leg(fx: DataFrame) -> DataFrame:
    """Return the USD rates against the base currency as ``datadate, usd``."""
    return (
        _clean_base_rates(fx)
        .filter(F.col("curcd") == USD)
        .selectExpr("datadate", "rate AS usd")
    )


def usd_cross_rates(fx: DataFrame) -> DataFrame:
    """Compute ``usdconv`` (local currency per USD) for each pair of vendor row and USD row on the same date.

    Rates are not deduplicated or forward-filled. The cross rate is null if either leg is missing or invalid.
    """
    return (
        _clean_base_rates(fx)
        .join(usd_leg(fx), "datadate", "left")
        .selectExpr(*RATE_KEY, "rate / usd AS usdconv")
    )


def usd_rate_ranges(fx: DataFrame) -> DataFrame:
    """Summarise :func:`usd_cross_rates` for the build, with one row per currency and date.

    ``lowest`` and ``highest`` bound the date's cross rates, and ``has_gap`` is true if any of them is null. Joining
    this summary instead of the cross rates prevents fan-out from duplicate vendor rows.
    """
    grouped = _clean_base_rates(fx).groupBy(RATE_KEY)
    stats = grouped.agg(
        F.expr("min(rate) AS low"),
        F.expr("max(rate) AS high"),
        F.expr("any(rate IS NULL) AS gap"),
    )
    return stats.select(
        *RATE_KEY,
        (F.col("low") / _usd_value_on_date("high")).alias("lowest"),
        (F.col("high") / _usd_value_on_date("low")).alias("highest"),
        (F.col("gap") | F.coalesce(_usd_value_on_date("gap"), F.lit(True))).alias(
            "has_gap"
        ),
    )


def daily_usd_rates(fx: DataFrame) -> DataFrame:
    """Compute one ``usdconv`` per currency and date, where available: max valid rate divided by max valid USD rate."""
    daily = (
        _clean_base_rates(fx)
        .filter("rate IS NOT NULL")
        .groupBy(RATE_KEY)
        .agg(F.max("rate").alias("rate"))
    )
    return daily.select(
        *RATE_KEY, (F.col("rate") / _usd_value_on_date("rate")).alias("usdconv")
    ).filter("usdconv IS NOT NULL")


def attach_cross_rates(quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Join quotes to cross rates on currency and exact date, with one row per match. Unmatched quotes are dropped."""
    return quotes.join(broadcast_if_small(usd_cross_rates(fx)), RATE_KEY)


def attach_rate_range(
    quotes: DataFrame, fx: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join quotes to :func:`usd_rate_ranges` on currency and exact date."""
    return quotes.join(broadcast_if_small(usd_rate_ranges(fx)), RATE_KEY, how)


def attach_daily_rate(quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Join quotes to the single daily ``usdconv`` on currency and exact date. Unmatched quotes are dropped."""
    return quotes.join(broadcast_if_small(daily_usd_rates(fx)), RATE_KEY)


def forward_fill_rates(rates: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill each rate from ``rate_date`` to every ``day`` before the next rate, for at most ``max_age_days``."""
    next_rate_date = F.lead("datadate").over(
        Window.partitionBy("curcd").orderBy("datadate")
    )
    last_day = F.least(
        F.date_sub(next_rate_date, 1), F.date_add("datadate", max_age_days)
    )
    return rates.withColumn("last_day", last_day).selectExpr(
        "curcd",
        "datadate AS rate_date",
        "explode(sequence(datadate, last_day)) AS day",
        "usdconv",
    )


def price_at_asof_rate(
    daily_quotes: DataFrame, fx: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Convert daily prices to USD at the latest rate no older than ``max_age_days``, or null if there is none.

    The as-of logic runs only on the rates, so the quotes use a plain equi-join and are never sorted by currency.
    """
    rates = broadcast_if_small(forward_fill_rates(daily_usd_rates(fx), max_age_days))
    joined = daily_quotes.join(
        rates, F.expr("curcdd = curcd AND datadate = day"), "left"
    )
    usd_price = (nan_to_null("prccd") / F.col("usdconv")).alias("prc")
    return joined.select(
        "gvkey", "iid", "datadate", "curcdd", "rate_date", "usdconv", usd_price
    )
