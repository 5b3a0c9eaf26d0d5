"""Forecast next year's excess return from this year's return and size, refitting annually on an expanding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.sources.workspace import checkpoint

# Sums needed for a least-squares fit of y on x and z. Each name lists its factors, so "xy" is sum(x * y).
_MOMENTS = ("x", "z", "y", "xx", "zz", "xz", "xy", "zy")
# Features whose squared correlation is within this tolerance of 1 are collinear and have no unique fit.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_yearly_regressions(dataset: DataFrame, min_samples: int) -> DataFrame:
    """For each year, regress ``y`` on ``x`` and ``z`` over all earlier years. Omit years without a unique solution.

    Moments are aggregated in one pass and the windows process one row per year, so all refits together cost one fit.
    """
    terms = {
        "n": ("sum", "1"),
        **{name: ("sum", " * ".join(name)) for name in _MOMENTS},
    }
    terms |= {
        f"{agg}_{feature}": (agg, feature) for agg in ("min", "max") for feature in "xz"
    }
    yearly = dataset.groupBy("year").agg(
        *(
            F.expr(f"{agg}({term}) FILTER (WHERE y IS NOT NULL) AS {name}")
            for name, (agg, term) in terms.items()
        )
    )
    window = "(ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cumulative = yearly.withColumns(
        {
            name: F.expr(f"{agg}({name}) OVER {window}")
            for name, (agg, _) in terms.items()
        }
    )
    centred = cumulative.filter(
        f"n >= {min_samples:d} AND min_x < max_x AND min_z < max_z"
    ).withColumns(
        {
            name: F.expr(f"{name} - {name[0]} * {name[1]} / n")
            for name in _MOMENTS
            if len(name) == 2
        }
    )
    return (
        centred.withColumn("determinant", F.expr("xx * zz - xz * xz"))
        .filter(F.col("determinant") > _COLLINEARITY_TOLERANCE * F.expr("abs(xx * zz)"))
        .selectExpr(
            "*",
            "(zz * xy - xz * zy) / determinant AS slope_x",
            "(xx * zy - xz * xy) / determinant AS slope_z",
        )
        .selectExpr(
            "year",
            "(y - slope_x * x - slope_z * z) / n AS intercept",
            "slope_x",
            "slope_z",
        )
    )


def forecast_excess_returns(
    company_years: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Return next year's ``forecast`` and ``actual`` ``ler`` for each company-year with a positive closing cap."""
    window_sql = "OVER (PARTITION BY gvkey ORDER BY year)"
    target_sql = (
        f"IF(lead(year) {window_sql} = year + 1, lead(ler) {window_sql}, NULL) AS y"
    )
    df = company_years.selectExpr(
        "gvkey", "year", "ler AS x", "ln(mcend) AS z", target_sql
    )
    dataset = checkpoint(df.filter("z IS NOT NULL"))
    # Safe to broadcast: one row of coefficients per year.
    return dataset.join(
        F.broadcast(fit_yearly_regressions(dataset, min_samples)), "year"
    ).selectExpr(
        "gvkey",
        "year",
        "intercept + slope_x * x + slope_z * z AS forecast",
        "y AS actual",
    )
