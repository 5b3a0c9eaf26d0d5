"""Transformations for the streaming jobs. Each function accepts both streaming and batch DataFrames.

The vendor corrects quotes of any age, so there are no watermarks and late data is never dropped. State has a fixed
size per key and is merged by min, max or union, so results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import PRECISION_FLOOR, SIZE_FLOOR, DateRange
from firmvalue.functions.aggregates import min_row
from firmvalue.functions.numbers import all_at_least, nan_to_null
from firmvalue.functions.periods import month_after, month_of
from firmvalue.operators import cleaning, extract, fx
from firmvalue.operators.checks import check_unique_key
from firmvalue.operators.revisions import latest_revision_struct
from firmvalue.operators.selection import ISSUE
from firmvalue.streaming.copies import deduplicate_stream


def distinct_month_ends(
    daily_quotes: DataFrame, companies: DataFrame, dates: DateRange = DateRange()
) -> DataFrame:
    """Return the global feed's staged rows without exact duplicates.

    Company details are joined after deduplication to keep them out of the state store.
    """
    check_unique_key(companies, ["gvkey"], "the company master")
    quotes = extract.extract_quotes(daily_quotes, schemas.GLOBAL, dates)
    quotes = quotes.withColumns(
        {name: nan_to_null(name) for name, dtype in quotes.dtypes if dtype == "double"}
    )
    return extract.attach_company(
        deduplicate_stream(quotes, quotes.columns),
        companies.select(*schemas.COMPANY_MASTER),
    )


def current_revisions(changes: DataFrame) -> DataFrame:
    """Return each revised quote's latest revision and distinct revision count. Deleted quotes are kept with op 'D'."""
    value_cols = ("op", "curcdm", "prccm", "ajexm", "trfm", "cshom")
    return (
        deduplicate_stream(
            changes.select("rev_id", "revised_at", *schemas.QUOTE_KEY, *value_cols),
            ["rev_id"],
        )
        .groupBy(*schemas.QUOTE_KEY)
        .agg(
            latest_revision_struct(*value_cols).alias("change"),
            F.expr("count(*) AS n_changes"),
        )
        .select(
            *schemas.QUOTE_KEY,
            *(f"change.{name}" for name in ("rev_id", *value_cols)),
            "n_changes",
        )
    )


def monthly_bars(daily_quotes: DataFrame) -> DataFrame:
    """Compute split-adjusted OHLC bars per issue, currency and month. Same-day ties resolve to the lowest price."""
    return (
        daily_quotes.filter(
            F.col("curcdd").isNotNull()
            & all_at_least(PRECISION_FLOOR, "prccd", "ajexdi")
        )
        .withColumn("price", F.expr("prccd / ajexdi"))
        .groupBy(*ISSUE, "curcdd", month_of().alias("month"))
        .agg(
            F.expr("max(datadate) AS last_day"),
            F.expr("min(struct(datadate, price)).price AS open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("min(struct(-day(datadate), price)).price AS close_price"),
            # Count distinct dates using a bitmask with one bit per day of the month.
            F.expr(
                "CAST(bit_count(bit_or(shiftleft(1L, day(datadate)))) AS BIGINT) AS n_days"
            ),
        )
    )


def issue_returns(monthly_quotes: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute each issue's USD return ``tsr`` and opening market cap ``mcbeg`` for months with a prior-month quote.

    Each quote is exploded into two rows: the close of its own month and the open of the next. A late quote therefore
    updates both returns without requiring a lag or the issue's full history.
    """
    quotes = cleaning.conform_feed(monthly_quotes, schemas.NORTH_AMERICA)
    valid_quotes = quotes.filter(
        (nan_to_null("csho") > 0) & all_at_least(PRECISION_FLOOR, "prcc", "trf", "ajex")
    )
    exploded_quotes = cleaning.add_usd_values(
        fx.attach_daily_rate(valid_quotes, fx_rates)
    ).select(
        *ISSUE,
        F.struct("datadate", "mcend", "adj").alias("quote"),
        F.posexplode(F.array("month", month_after())).alias("opens", "month"),
    )
    issue_months = exploded_quotes.groupBy(*ISSUE, "month").agg(
        F.expr("min(IF(opens = 1, quote, NULL)) AS opening"),
        F.expr("min(IF(opens = 0, quote, NULL)) AS closing"),
    )
    return issue_months.filter(
        "opening IS NOT NULL AND closing IS NOT NULL"
    ).selectExpr(
        *ISSUE,
        "month",
        "opening.mcend AS mcbeg",
        "closing.adj / opening.adj - 1 AS tsr",
    )


def size_floor_entries(
    daily_quotes: DataFrame, fx_rates: DataFrame, size_floor: float = SIZE_FLOOR
) -> DataFrame:
    """Return the date and issue with which each company first reached ``size_floor``, and its peak market cap to date.

    A new entry requires a full rebuild because the company's entire history is then included in the market.
    """
    quotes = cleaning.conform_feed(daily_quotes, schemas.GLOBAL).filter(
        "tpci = '0' AND qunit = 1"
    )
    return (
        fx.attach_daily_rate(
            quotes.filter(all_at_least(PRECISION_FLOOR, "prcc")), fx_rates
        )
        .withColumn("cap", cleaning.market_cap("usdconv"))
        .filter(all_at_least(size_floor, "cap"))
        .groupBy("gvkey")
        .agg(min_row("datadate", "iid").alias("entry"), F.expr("max(cap) AS peak_cap"))
        .selectExpr(
            "gvkey",
            "entry.datadate AS entry_date",
            "entry.iid AS entry_iid",
            "peak_cap",
        )
    )
