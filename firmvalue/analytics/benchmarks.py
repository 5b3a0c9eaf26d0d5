"""Alternative market benchmarks: size deciles, capped weights and sigma-clipped returns.

Each month contains every company, so these functions avoid shuffling a whole month into one task. Broadcast tables
have one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import split_for_precise_sum
from firmvalue.functions.numbers import to_significant_digits
from firmvalue.operators.ranking import number_rows, quantile_class
from firmvalue.operators.tables import union_all
from firmvalue.sources.workspace import checkpoint

# Number of size classes to aggregate into per doubling of market cap.
_CLASSES_PER_DOUBLING = 2


def size_decile_returns(panel: DataFrame) -> DataFrame:
    """Aggregate company count, market cap, mean returns and excess value by month and size decile (1 = smallest)."""
    with_size = panel.filter("mcbeg > 0").select(
        "month",
        "gvkey",
        "mcbeg",
        "tsr",
        "xval",
        to_significant_digits(F.col("mcbeg"), 12).alias("size"),
    )
    return (
        number_rows(with_size, by=["month"], order=["size", "gvkey"])
        .groupBy("month", quantile_class(10).alias("decile"))
        .agg(
            F.expr("count(*) AS nco"),
            F.expr("sum(mcbeg) AS mcbeg"),
            F.expr("sum(tsr * mcbeg) / sum(mcbeg) AS weighted_return"),
            F.expr("avg(tsr) AS equal_return"),
            F.expr("sum(xval) AS xval"),
        )
    )


def _compute_weight_caps(constituents: DataFrame, max_multiple: float) -> DataFrame:
    """Compute each month's weight ``cap`` and the scaling ``factor`` for uncapped companies.

    Size class totals give the factor at each class boundary and identify the class where capping starts. Only the
    companies in that class are sorted. The window functions run over one row per month and class.
    """
    bucketed = constituents.selectExpr(
        "month",
        "mcbeg",
        "gvkey",
        f"floor(log2(mcbeg) * {_CLASSES_PER_DOUBLING}) AS size_class",
    )
    month_window = Window.partitionBy("month")
    running_window = month_window.orderBy("size_class")
    class_totals = bucketed.groupBy("month", "size_class").agg(
        F.expr("count(*) AS nco"),
        F.expr("sum(mcbeg) AS capital"),
        F.expr("max(mcbeg) AS largest"),
    )
    boundary_columns = {
        "cap": max_multiple / F.sum("nco").over(month_window),
        "n_above": F.sum("nco").over(month_window) - F.sum("nco").over(running_window),
        "below": F.zeroifnull(
            F.sum("capital").over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ),
    }
    classes = checkpoint(class_totals.withColumns(boundary_columns))
    factor_expr = "(1 - cap * n_above) / (below + capital)"
    capped_by_month = classes.filter(f"largest * {factor_expr} >= cap").groupBy("month")
    cutoff_class = capped_by_month.agg(
        F.expr("min(struct(size_class, cap, n_above, below)) AS class")
    ).select("month", "class.*")
    cutoff_companies = checkpoint(
        bucketed.join(F.broadcast(cutoff_class), ["month", "size_class"])
    )
    ranked = number_rows(
        cutoff_companies, by=["month"], order=["mcbeg", "gvkey"], amount="mcbeg"
    ).withColumns(
        {
            "n_above": F.expr("n_above + group_size - place"),
            "capital": F.col("running_total"),
        }
    )
    candidate_factors = union_all(
        df.selectExpr("month", "cap", f"{factor_expr} AS factor")
        for df in (classes, ranked)
    )
    return candidate_factors.groupBy("month").agg(
        F.expr("max(cap) AS cap"), F.expr("max(factor) AS factor")
    )


def capped_market_weights(returns: DataFrame, max_multiple: float = 10.0) -> DataFrame:
    """Compute market weights capped at ``max_multiple`` times the equal weight, and the monthly ``capped_return``.

    Redistributing excess weight until none exceeds the cap scales all uncapped companies by the same factor. With the
    k largest capped, that factor is the remaining weight divided by the uncapped market cap, and the correct k
    maximises it. It can therefore be found with a running total instead of by iteration.
    """
    if max_multiple < 1:
        raise ValueError("weights below an equal share cannot sum to 1")
    constituents = returns.filter("mcbeg > 0")
    weight_caps = checkpoint(_compute_weight_caps(constituents, max_multiple))
    weighted = constituents.join(F.broadcast(weight_caps), "month").withColumn(
        "weight", F.expr("least(cap, mcbeg * factor)")
    )
    index_returns = weighted.groupBy("month").agg(
        F.expr("sum(weight * tsr) AS capped_return")
    )
    return weighted.join(F.broadcast(index_returns), "month").select(
        "gvkey", "month", "weight", "capped_return"
    )


def _compute_clipping_bounds(returns: DataFrame, max_deviations: float) -> DataFrame:
    """Compute monthly return statistics and the ``low`` and ``high`` bounds for the next clipping iteration."""
    half_width = max_deviations * F.stddev_pop("tsr")
    min_return = F.min("tsr")
    max_return = F.max("tsr")
    low = F.greatest(min_return, F.avg("tsr") - half_width)
    high = F.least(max_return, F.avg("tsr") + half_width)
    return returns.groupBy("month").agg(
        F.expr("count(*) AS n_kept"),
        F.expr("try_divide(sum(tsr * mcbeg), sum(mcbeg)) AS clipped_return"),
        low.alias("low"),
        high.alias("high"),
        # If all returns are equal there are no outliers, even if their mean has floating-point error.
        ((min_return < max_return) & ((min_return < low) | (high < max_return))).alias(
            "has_outliers"
        ),
    )


def clipped_market_returns(
    returns: DataFrame, max_deviations: float = 4.0
) -> DataFrame:
    """Compute each month's cap-weighted return after removing outliers by iterative sigma clipping.

    An outlier is more than ``max_deviations`` standard deviations from the mean of the remaining returns; ``n_rounds``
    counts the iterations that removed any. The remaining returns always form an interval, so the loop only tracks two
    bounds per month. Each iteration re-aggregates the months that have not converged, so ``returns`` should be cheap
    to scan, as a build's returns are.
    """
    if max_deviations <= 1:
        raise ValueError(
            "a band of one standard deviation or less can remove every return"
        )
    iteration_stats = [checkpoint(_compute_clipping_bounds(returns, max_deviations))]
    while not (
        bounds := iteration_stats[-1]
        .filter("has_outliers")
        .select("month", "low", "high")
    ).isEmpty():
        inliers = returns.join(F.broadcast(bounds), "month").filter(
            "tsr BETWEEN low AND high"
        )
        iteration_stats.append(
            checkpoint(_compute_clipping_bounds(inliers, max_deviations))
        )
    by_month = union_all(iteration_stats).groupBy("month")
    return by_month.agg(
        F.expr("CAST(count_if(has_outliers) AS INT) AS n_rounds"),
        F.expr("min(n_kept) AS n_kept"),
        F.expr("max(n_kept) - min(n_kept) AS n_removed"),
        F.expr("min_by(clipped_return, n_kept) AS clipped_return"),
    )


def exclusion_impact(panel: DataFrame) -> DataFrame:
    """Compute the leave-one-out market impact of every company at once, without a rebuild.

    ``max_shift`` is the largest change in a monthly market return, ``index_ratio`` is the ratio of the new final index
    to the original, and ``xval_moved`` is the absolute excess value that all other companies would gain or lose.
    """
    # Subtract the company from the market total per component, which stays exact even if it dominates the market.
    part_names = ("cap", "cap_remainder", "gain", "gain_remainder")
    parts = dict(
        zip(
            part_names,
            (*split_for_precise_sum("mcbeg"), *split_for_precise_sum("tsr * mcbeg")),
        )
    )
    market_totals = panel.groupBy("month").agg(
        *(F.expr(f"sum({part}) AS {name}") for name, part in parts.items())
    )
    cap, cap_remainder, gain, gain_remainder = (
        F.expr(f"{name} - ({part})") for name, part in parts.items()
    )
    return (
        panel.join(F.broadcast(market_totals), "month")
        .withColumn("rest", cap + cap_remainder)
        .withColumn(
            "shift",
            F.zeroifnull(F.try_divide(gain + gain_remainder, "rest") - F.col("mkttsr")),
        )
        .groupBy("gvkey")
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("max(abs(shift)) AS max_shift"),
            F.product(F.expr("1 + shift / (1 + mkttsr)")).alias("index_ratio"),
            F.expr("sum(abs(shift * rest * delta)) AS xval_moved"),
        )
    )
