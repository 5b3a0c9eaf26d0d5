"""Audits of the quote feeds. Quotes are deduplicated per issue and date or month before any lag is computed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import PRECISION_FLOOR
from firmvalue.functions.aggregates import min_row
from firmvalue.functions.numbers import all_at_least, nan_to_null
from firmvalue.functions.periods import month_after, month_of
from firmvalue.operators.returns import add_lag_columns
from firmvalue.operators.selection import ISSUE
from firmvalue.operators.tables import union_all

# 2^14 HyperLogLog registers give the distinct counts a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def find_vendor_return_mismatches(
    monthly_quotes: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Find issue-months whose computed return differs from the vendor's by more than ``tolerance`` percentage points.

    Both returns are in the quote currency, so months in which the currency changed are skipped.
    """
    deduplicated = (
        monthly_quotes.filter(
            F.col("curcdm").isNotNull()
            & all_at_least(PRECISION_FLOOR, "prccm", "trfm", "ajexm")
        )
        .withColumn("trt1m", nan_to_null("trt1m"))
        .groupBy(*ISSUE, month_of().alias("month"))
        .agg(
            min_row(
                "datadate", "prccm", "trfm", "ajexm", "curcdm", nullable=("trt1m",)
            ).alias("quote")
        )
        .selectExpr(
            *ISSUE,
            "month",
            "quote.curcdm",
            "quote.trt1m",
            "quote.prccm * quote.trfm / quote.ajexm AS adj",
        )
    )
    return (
        add_lag_columns(deduplicated, ISSUE, "month", ("month", "curcdm", "adj"))
        .filter(
            (month_after("prev_month") == F.col("month"))
            & (F.col("prev_curcdm") == F.col("curcdm"))
        )
        .selectExpr(*ISSUE, "month", "100 * (adj / prev_adj - 1) AS computed", "trt1m")
        .filter(F.expr("abs(round(computed - trt1m, 6))") > tolerance)
    )


def find_month_end_flag_errors(daily_quotes: DataFrame) -> DataFrame:
    """Find issue-months whose month-end flag (used by the extract) is missing, duplicated or before the last quote."""
    months = daily_quotes.groupBy(*ISSUE, month_of().alias("month")).agg(
        F.expr("max(datadate) AS last_day"),
        # A day-of-month bitmask counts distinct dates without a second shuffle.
        F.expr(
            "CAST(bit_count(bit_or(IF(monthend = 1, shiftleft(1L, day(datadate)), 0L))) AS BIGINT) AS n_flagged"
        ),
        F.expr("min(IF(monthend = 1, datadate, NULL)) AS first_flagged"),
    )
    problem = (
        "CASE WHEN n_flagged = 0 THEN 'no_flag' WHEN n_flagged > 1 THEN 'several_flags'"
        " WHEN first_flagged < last_day THEN 'flag_not_last' END AS problem"
    )
    classified = months.selectExpr(
        *ISSUE, "month", problem, "last_day", "n_flagged", "first_flagged"
    )
    return classified.filter("problem IS NOT NULL")


def detect_corporate_actions(daily_quotes: DataFrame) -> DataFrame:
    """Detect splits and payouts from changes in an issue's adjustment factors, with the total return across each.

    A ``split_ratio`` of 2 is a two-for-one split. The return is in the quote currency; it is null if that also changed.
    """
    deduplicated = (
        daily_quotes.filter(
            F.col("curcdd").isNotNull()
            & all_at_least(PRECISION_FLOOR, "prccd", "ajexdi", "trfd")
        )
        .groupBy(*schemas.QUOTE_KEY)
        .agg(min_row("prccd", "ajexdi", "trfd", "curcdd").alias("quote"))
        .selectExpr(
            *schemas.QUOTE_KEY,
            "quote.*",
            "quote.prccd * quote.trfd / quote.ajexdi AS adj",
        )
    )
    return (
        add_lag_columns(
            deduplicated,
            ISSUE,
            "datadate",
            ("datadate", "ajexdi", "trfd", "curcdd", "adj"),
        )
        .filter("ajexdi != prev_ajexdi OR trfd != prev_trfd")
        .selectExpr(
            *schemas.QUOTE_KEY,
            "prev_datadate AS prev_date",
            "prev_ajexdi / ajexdi AS split_ratio",
            "trfd / prev_trfd - 1 AS payout",
            "IF(curcdd = prev_curcdd, adj / prev_adj - 1, NULL) AS total_return",
        )
    )


def find_suspect_companies(panel: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Find exclusion list candidates: companies whose price or share count moves over ``max_ratio``-fold in a month.

    Correctly adjusted splits are not flagged. ``xval_at_stake`` sums the absolute excess value of the flagged months.
    """

    def is_outlier(ratio: str) -> Column:
        bounds = (1 / max_ratio, max_ratio)
        # Rounding is slow, so apply it only to the few ratios that fail the unrounded bounds check.
        return F.coalesce(
            ~F.expr(ratio).between(*bounds)
            & ~F.round(F.expr(ratio), 6).between(*bounds),
            F.lit(False),
        )

    share_growth = (
        "IF(mcbeg > 0 AND mcend > 0, try_divide(mcend, (1 + tsr) * mcbeg), NULL)"
    )
    return (
        panel.withColumns(
            {
                "price_jump": is_outlier("1 + tsr"),
                "share_jump": is_outlier(share_growth),
            }
        )
        .filter("price_jump OR share_jump")
        .groupBy("gvkey")
        .agg(
            F.expr("count_if(price_jump) AS price_jumps"),
            F.expr("count_if(share_jump) AS share_jumps"),
            F.expr("min(month) AS first_month"),
            F.expr("sum(abs(xval)) AS xval_at_stake"),
        )
    )


def estimate_feed_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row counts and approximate distinct company and issue counts per feed and year, with totals.

    A null year means all years, and the feed 'all' means all feeds. HyperLogLog sketches are built once per feed and
    year and merged for the totals, so the shuffle size does not grow with the number of companies.
    """
    quotes = union_all(
        df.select(F.lit(name).alias("feed"), *schemas.QUOTE_KEY)
        for name, df in feeds.items()
    )
    sketches = quotes.groupBy("feed", F.year("datadate").alias("year")).agg(
        F.expr("count(*) AS n_rows"),
        F.hll_sketch_agg("gvkey", _SKETCH_PRECISION).alias("companies"),
        F.hll_sketch_agg(F.concat_ws("|", *ISSUE), _SKETCH_PRECISION).alias("issues"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in ("companies", "issues")
    )
    return (
        sketches.cube("feed", "year")
        .agg(F.expr("sum(n_rows) AS n_rows"), *estimates)
        .fillna({"feed": "all"})
    )
