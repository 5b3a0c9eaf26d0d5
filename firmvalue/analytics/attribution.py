"""Attribute company performance to industry, currency and market exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.numbers import industry_group
from firmvalue.functions.periods import year_of
from firmvalue.operators import returns
from firmvalue.operators.selection import COMPANY
from firmvalue.sources.workspace import broadcast_if_small, materialize


def industry_benchmark_value(panel: DataFrame) -> DataFrame:
    """Decompose each company-year's excess value into ``xval_own`` (relative to its industry) and ``xval_industry``.

    Industry returns are cap-weighted and include the company itself. Companies with no industry code form one group.
    """
    # Wrap the join key in a struct so that the join is null-safe on industry.
    keyed_panel = panel.withColumn(
        "peer_group", F.struct("month", industry_group().alias("industry"))
    )
    industry_returns = keyed_panel.groupBy("peer_group").agg(
        F.expr(
            "coalesce(try_divide(sum(tsr * mcbeg), sum(mcbeg)), max(mkttsr)) AS industry_tsr"
        )
    )
    return (
        keyed_panel.join(broadcast_if_small(industry_returns), "peer_group")
        .groupBy("gvkey", year_of().alias("year"))
        .agg(
            F.expr("sum((tsr - industry_tsr) * mcbeg * delta) AS xval_own"),
            F.expr("sum((industry_tsr - mkttsr) * mcbeg * delta) AS xval_industry"),
        )
    )


def currency_attribution(company_months: DataFrame) -> DataFrame:
    """Decompose each company-year's log USD return into an FX return and a local-currency return.

    Months in which the company changed currency cannot be decomposed and are excluded.
    """
    lagged = returns.add_monthly_returns(
        returns.add_lag_columns(company_months, COMPANY, "month", ("curcd", "usdconv"))
    )
    fx_return_expr = (
        "IF(curcd = prev_curcd, ln(prev_usdconv / usdconv), NULL) AS log_fx"
    )
    monthly_returns = materialize(
        lagged.selectExpr("gvkey", "month", "since", "tsr", fx_return_expr)
    )
    return (
        returns.keep_consecutive(
            monthly_returns, returns.observed_calendar(monthly_returns)
        )
        .filter("log_fx IS NOT NULL")
        .groupBy("gvkey", year_of().alias("year"))
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("sum(log1p(tsr)) AS log_usd"),
            F.expr("sum(log_fx) AS log_fx"),
        )
        .withColumn("log_local", F.expr("log_usd - log_fx"))
    )


def market_betas(panel: DataFrame, min_months: int = 24) -> DataFrame:
    """Estimate each company's alpha, beta and residual volatility by OLS of its monthly return on the market's."""
    regressions = panel.groupBy("gvkey").agg(
        F.expr("count(*) AS n_months"),
        F.expr("min(mkttsr) < max(mkttsr) AS market_varies"),
        F.expr("regr_intercept(tsr, mkttsr) AS alpha"),
        F.expr("regr_slope(tsr, mkttsr) AS beta"),
        F.expr("regr_syy(tsr, mkttsr) AS syy"),
        F.expr("regr_sxy(tsr, mkttsr) AS sxy"),
    )
    residual_vol_expr = (
        "sqrt(try_divide(greatest(syy - beta * sxy, 0), n_months - 2)) AS residual_vol"
    )
    valid_regressions = regressions.filter(
        (F.col("n_months") >= min_months) & F.col("market_varies")
    )
    return valid_regressions.selectExpr(
        "gvkey", "n_months", "alpha", "beta", residual_vol_expr
    )
