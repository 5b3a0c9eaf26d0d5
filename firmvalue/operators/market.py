"""The cap-weighted market index and company performance relative to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.errors import MarketIndexError
from firmvalue.operators.returns import keep_consecutive, observed_calendar

INDEX_COLUMNS = (
    "month",
    "mcbeg",
    "usdtsr",
    "mkttsr",
    "lmkttsr",
    "lmktex",
    "mktindex",
    "mcindex",
    "delta",
)


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Aggregate opening market cap ``mcbeg``, USD return ``usdtsr`` and market return ``mkttsr`` per observed month."""
    monthly_totals = observed_calendar(
        returns, F.expr("sum(mcbeg) AS mcbeg"), F.expr("sum(tsr * mcbeg) AS usdtsr")
    )
    return monthly_totals.selectExpr("*", "try_divide(usdtsr, mcbeg) AS mkttsr")


def check_market(market: DataFrame, base_month: int) -> None:
    """Raise :class:`MarketIndexError` unless the monthly returns include the base month and can be compounded."""
    returns = dict(market.select("month", "mkttsr").collect())
    if base_month not in returns:
        raise MarketIndexError(
            f"the base month {base_month} has no market return; choose a base year that has quotes"
        )
    if invalid_months := sorted(
        month
        for month, value in returns.items()
        if value is None or not -1 < value < float("inf")
    ):
        raise MarketIndexError(
            f"the market has no capital or no usable return in the months {invalid_months}"
        )


def compute_market_index(market: DataFrame, base_month: int) -> DataFrame:
    """Compound the monthly returns into an index. The unpartitioned windows have only one row per month.

    ``mktindex`` is the value of one dollar invested before the first month, and ``mcindex`` is the growth in total
    market cap. ``delta`` converts a month's amounts to base-month dollars at the market return.
    """
    log_returns = market.selectExpr(
        "*",
        "log1p(mkttsr) AS lmkttsr",
        "sum(log1p(mkttsr)) OVER (ORDER BY month) AS lmktex",
    )
    return log_returns.selectExpr(
        "*",
        "exp(lmktex) AS mktindex",
        "try_divide(lead(mcbeg) OVER (ORDER BY month), first(mcbeg) OVER (ORDER BY month)) AS mcindex",
        f"exp(max(IF(month = {base_month:d}, lmktex, NULL)) OVER () - lmktex) AS delta",
    )


def attach_market(
    returns: DataFrame, market_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``monthno``, ``mkttsr`` and ``delta`` from the market index to returns between consecutive months."""
    return keep_consecutive(returns, market_index, "mkttsr", "delta", how=how)


def add_value_measures(returns: DataFrame) -> DataFrame:
    """Add performance measures to returns already joined to the market index. Amounts are in billions of USD.

    ``xval``       excess value: the return above the market times opening market cap, in base-month dollars
    ``ler``        log excess return, which is additive over time
    ``cf``         cash flow to shareholders; negative when they paid for new shares
    ``xval_cash``  ``cf`` in base-month dollars
    ``mcadj``      opening market cap in base-month dollars
    """
    cash_flow = "((1 + tsr) * mcbeg - mcend)"
    return returns.selectExpr(
        "*",
        "(tsr - mkttsr) * mcbeg * delta AS xval",
        "log1p(tsr) - log1p(mkttsr) AS ler",
        f"{cash_flow} AS cf",
        f"{cash_flow} * delta AS xval_cash",
        "mcbeg * delta AS mcadj",
    )
