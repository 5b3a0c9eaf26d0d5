"""Measure the drift between two builds and attribute it to causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.periods import year_of
from firmvalue.operators import market
from firmvalue.operators.gathering import repartition_by_key
from firmvalue.operators.selection import COMPANY
from firmvalue.operators.tables import union_all
from firmvalue.parallel import run_concurrently
from firmvalue.plans.build import Build

DRIFT_CAUSES = (
    "own_prices",
    "chosen_issue",
    "size_screen",
    "market_return",
    "discounting",
)

_SIDES = ("old", "new")
_COMPANY_COLUMNS = ("iid", "prev_iid", "since", "tsr", "mcbeg")
_COMPARED_COLUMNS = (*_COMPANY_COLUMNS, "mkttsr", "delta", "xval")


def release_drift(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare two company-year tables row by row, over the years that both contain.

    ``status`` is 'added', 'dropped', 'changed' or 'same', and ``drift`` treats a missing side as zero. ``relabelled``
    flags a change of country or industry; it is null unless both sides have the row.
    """

    def prepare_side(df: DataFrame, other_df: DataFrame, alias: str) -> DataFrame:
        # One row per year, so it is safe to broadcast.
        other_years = F.broadcast(other_df.select("year").distinct())
        struct_expr = f"struct(xval, nmo, struct(loc, gsubind) AS labels) AS {alias}"
        return df.join(other_years, "year", "left_semi").selectExpr(
            "gvkey", "year", struct_expr
        )

    drift = F.expr("coalesce(new.xval, 0) - coalesce(old.xval, 0)")
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when((F.abs(drift) > tolerance) | F.expr("old.nmo != new.nmo"), "changed")
        .otherwise("same")
    )
    joined = prepare_side(old, new, "old").join(
        prepare_side(new, old, "new"), ["gvkey", "year"], "full"
    )
    return joined.select(
        "gvkey",
        "year",
        status.alias("status"),
        F.expr("old.xval AS xval_old"),
        F.expr("new.xval AS xval_new"),
        drift.alias("drift"),
        F.expr("old.labels != new.labels AS relabelled"),
    )


def _join_build_months(before: Build, after: Build) -> DataFrame:
    """Return every company-month in either build, with each build's values as ``old_<name>`` and ``new_<name>``.

    Only company-level columns are shuffled, once, with at most two rows per company and calendar month. Each build's
    market data is joined afterwards. ``in_one_build`` flags companies that appear in only one build.
    """
    builds = dict(zip(_SIDES, (before, after)))
    run_concurrently(
        before.candidates.sparkSession, lambda build: build.market, builds.values()
    )
    combined = union_all(
        build.linked_months.select(
            "gvkey", "month", F.lit(side == "new").alias("is_new"), *_COMPANY_COLUMNS
        )
        for side, build in builds.items()
    )
    record = f"struct({', '.join(_COMPANY_COLUMNS)})"
    spec = "PARTITION BY gvkey ORDER BY month, is_new"
    window = f"OVER ({spec})"
    full_window = (
        f"OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    paired = repartition_by_key(combined, COMPANY).selectExpr(
        "gvkey",
        "month",
        f"CASE WHEN NOT is_new THEN {record} WHEN lag(month) {window} = month THEN lag({record}) {window} END AS old",
        f"IF(is_new, {record}, NULL) AS new",
        f"lead(month) {window} IS DISTINCT FROM month AS is_last",
        f"min(is_new) {full_window} = max(is_new) {full_window} AS in_one_build",
    )
    paired = paired.filter("is_last").drop("is_last")
    for side, build in builds.items():
        # Excess value does not depend on the closing market cap, so a null placeholder is enough.
        months = paired.selectExpr("*", f"{side}.*", "double(NULL) AS mcend")
        with_measures = market.add_value_measures(
            market.attach_market(months, build.market, how="left")
        )
        paired = with_measures.selectExpr(
            *paired.columns, *(f"{name} AS {side}_{name}" for name in _COMPARED_COLUMNS)
        )
    return paired.drop(*_SIDES)


def attribute_drift(before: Build, after: Build) -> DataFrame:
    """Decompose each company-year's change in excess value between two builds into additive :data:`DRIFT_CAUSES`.

    A month with a return in both builds is attributed in three steps: update the company's return and market cap with
    the old market held fixed, then the market return, then the discount factor. The first step (or the whole change,
    if only one build has a return) is attributed to ``size_screen`` if only one build includes the company, to
    ``chosen_issue`` if the opening or closing issue differs, and otherwise to ``own_prices``. If the company's months
    are unchanged but a return appears or disappears because the market calendar gained or lost a month, the change is
    attributed to ``market_return``.
    """
    in_both = "old_xval IS NOT NULL AND new_xval IS NOT NULL"
    xval_at_old_market = (
        f"IF({in_both}, (new_tsr - old_mkttsr) * new_mcbeg * old_delta, new_xval)"
    )
    months = _join_build_months(before, after).selectExpr(
        "gvkey",
        "month",
        "old_xval AS xval_before",
        "new_xval AS xval_after",
        "coalesce(new_xval, 0) - coalesce(old_xval, 0) AS drift",
        f"coalesce({xval_at_old_market}, 0) - coalesce(old_xval, 0) AS own_step",
        f"IF({in_both}, (old_mkttsr - new_mkttsr) * new_mcbeg * old_delta, 0) AS market_step",
        f"IF({in_both}, (new_tsr - new_mkttsr) * new_mcbeg * (new_delta - old_delta), 0) AS discount_step",
        """CASE WHEN in_one_build THEN 'size_screen'
                WHEN old_iid != new_iid OR old_prev_iid != new_prev_iid THEN 'chosen_issue'
                WHEN (old_xval IS NULL OR new_xval IS NULL) AND old_since = new_since THEN 'market_return'
                ELSE 'own_prices' END AS own_cause""",
    )
    contributions = {
        cause: F.expr(f"IF(own_cause = '{cause}', own_step, 0)")
        for cause in DRIFT_CAUSES
    }
    contributions["market_return"] += F.col("market_step")
    contributions["discounting"] += F.col("discount_step")
    months_with_return = months.filter(
        "xval_before IS NOT NULL OR xval_after IS NOT NULL"
    )
    return months_with_return.groupBy("gvkey", year_of().alias("year")).agg(
        *(F.sum(name).alias(name) for name in ("xval_before", "xval_after", "drift")),
        *(
            F.sum(contribution).alias(cause)
            for cause, contribution in contributions.items()
        ),
    )
