"""Monthly total shareholder returns in USD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.operators.selection import COMPANY

LINKED_COLUMNS = (
    "gvkey",
    "month",
    "prev_month",
    "since",
    "iid",
    "prev_iid",
    "mcbeg",
    "mcend",
    "tsr",
    "peak",
)


def add_lag_columns(
    df: DataFrame, unit: Sequence[str], order: str, names: Sequence[str]
) -> DataFrame:
    """Add a lagged ``prev_<name>`` column for each of ``names``, partitioned by ``unit``.

    With one row per date or month, the window partition size is bounded by the number of periods.
    """
    window = f"PARTITION BY {', '.join(unit)} ORDER BY {order}"
    return df.selectExpr(
        "*", *(f"lag({name}) OVER ({window}) AS prev_{name}" for name in names)
    )


def add_monthly_returns(
    monthly_quotes: DataFrame, unit: Sequence[str] = COMPANY
) -> DataFrame:
    """Add the opening market cap ``mcbeg`` and the return ``tsr`` since the previous quote for the same ``unit``.

    ``since`` is that quote's month. It is null if there is no previous quote, or if that quote is for a different
    issue (``prev_iid``), whose price is not comparable.
    """
    return add_lag_columns(
        monthly_quotes, unit, "month", ("month", "iid", "mcend", "adj")
    ).selectExpr(
        *monthly_quotes.columns,
        "prev_month",
        "prev_iid",
        "IF(iid = prev_iid, prev_month, NULL) AS since",
        "prev_mcend AS mcbeg",
        "adj / prev_adj - 1 AS tsr",
    )


def observed_calendar(returns: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Build the calendar of return periods: each ``month``, its ``monthno`` and the previous observed month ``since``.

    Observed months are numbered from 0, so a return can span a month that has no quotes at all. Periods with no
    returns are omitted. ``agg_exprs`` are computed over each period's returns in the same pass. The unpartitioned
    window has only one row per pair of months, regardless of the number of companies.
    """
    periods = returns.groupBy("month", "since").agg(
        F.expr("count(*) AS n_returns"), *agg_exprs
    )
    numbered = periods.selectExpr(
        "*",
        "dense_rank() OVER (ORDER BY month) - 1 AS monthno",
        "max(month) OVER (ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS preceding",
    )
    return numbered.filter("since = preceding").drop("preceding")


def keep_consecutive(
    returns: DataFrame, calendar: DataFrame, *extra_cols: str, how: str = "inner"
) -> DataFrame:
    """Keep returns that span exactly one calendar period, adding the calendar's ``monthno`` and ``extra_cols``.

    The calendar is broadcast because it has at most one row per month.
    """
    periods = F.broadcast(calendar.selectExpr("month", "since", "monthno", *extra_cols))
    return returns.join(periods, ["month", "since"], how)
