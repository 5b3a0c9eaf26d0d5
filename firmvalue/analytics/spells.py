"""Investment metrics for listing spells, a company's runs of consecutive monthly returns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Search interval for the monthly internal rate of return.
RATE_BOUNDS = (-0.5, 1.0)


def _group_by_spell(panel: DataFrame) -> GroupedData:
    """Group by company and spell (gaps and islands): month number minus row number is constant within a spell.

    The size of each company's window partition is bounded by the number of calendar months.
    """
    spell_id = F.expr(
        "monthno - row_number() OVER (PARTITION BY gvkey ORDER BY monthno)"
    )
    return panel.withColumn("spell", spell_id).groupBy("gvkey", "spell")


def value_decomposition(panel: DataFrame) -> DataFrame:
    """Decompose each spell's excess value as an NPV: ``closing`` capital minus ``opening`` capital plus ``cash``."""
    spells = _group_by_spell(panel).agg(
        F.expr("min(month) AS first_month"),
        F.expr("max(month) AS last_month"),
        F.expr("count(*) AS n_months"),
        F.expr("min_by(mcadj * (1 + mkttsr), month) AS opening"),
        F.expr("max_by(mcend * delta, month) AS closing"),
        F.expr("sum(xval_cash) AS cash"),
        F.expr("sum(xval) AS xval"),
    )
    return spells.drop("spell")


def _sign_of_present_value(rate: Column) -> Column:
    """Return the sign of the NPV at ``rate``, using Horner's rule over ``flows`` in reverse chronological order."""
    return F.signum(
        F.aggregate(
            "flows", F.lit(0.0), lambda acc, cash_flow: acc / (1 + rate) + cash_flow
        )
    )


def money_weighted_returns(panel: DataFrame, precision: float = 1e-9) -> DataFrame:
    """Compute each spell's monthly internal rate of return (``irr``) by bisection, to within ``precision``.

    The investor buys at the opening market cap, receives each month's cash flow and sells at the closing market cap.
    The rate is null unless the NPV changes sign between the :data:`RATE_BOUNDS`.
    """
    spells = _group_by_spell(panel).agg(
        F.expr("min(month) AS first_month"),
        F.expr("count(*) AS n_months"),
        F.expr("min_by(mcbeg, month) AS purchase"),
        F.expr("max_by(cf + mcend, month) AS sale"),
        F.expr("sort_array(collect_list(struct(month, cf)), false).cf AS cash"),
    )
    cash_flows = spells.withColumn(
        "flows",
        F.expr("concat(array(sale), slice(cash, 2, size(cash)), array(-purchase))"),
    )

    low, high = RATE_BOUNDS
    n_iterations = math.ceil(math.log2((high - low) / precision))
    step_sizes = F.lit(
        [(high - low) / 2**iteration for iteration in range(2, n_iterations + 1)]
    )

    def apply_bisection_step(rate: Column, step_size: Column) -> Column:
        # The root lies above any rate whose NPV has the same sign as at the lower bound.
        return rate + step_size * _sign_of_present_value(rate) * F.col("at_low")

    root = F.aggregate(step_sizes, F.lit((low + high) / 2), apply_bisection_step)
    is_bracketed = F.col("at_low") * _sign_of_present_value(F.lit(high)) < 0
    return cash_flows.withColumn("at_low", _sign_of_present_value(F.lit(low))).select(
        "gvkey", "first_month", "n_months", F.when(is_bracketed, root).alias("irr")
    )
