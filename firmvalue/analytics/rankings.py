"""Company rankings, value concentration and rank persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import latest_values, precise_sum
from firmvalue.operators.labels import year_bounds
from firmvalue.operators.ranking import (
    number_rows,
    add_rank_range,
    quantile_class,
    rank_from_both_ends,
)
from firmvalue.parallel import spread


def rolling_period_leaders(
    company_years: DataFrame, spans: Sequence[int] = (5, 10, 20), depth: int = 10
) -> DataFrame:
    """Return the companies ranked in the top or bottom ``depth`` for every rolling period of the given lengths.

    Ties share the best rank. Rows are repartitioned by company before being exploded into periods.
    """
    first_year, last_year = (
        year_bounds(company_years).select("first_year", "last_year").fillna(0).first()
    )
    period_cols = ["year_from", "year_to"]
    totals = (
        spread(company_years, "gvkey")
        .withColumn("span", F.explode(F.lit(sorted(set(spans)))))
        .withColumn("year_from", F.expr("explode(sequence(year - span + 1, year))"))
        .withColumn("year_to", F.expr("year_from + span - 1"))
        .filter((F.col("year_from") >= first_year) & (F.col("year_to") <= last_year))
        .groupBy(*period_cols, "gvkey")
        .agg(precise_sum("xval").alias("xval"), F.expr("count(*) AS n_years"))
    )
    leaders = rank_from_both_ends(totals, period_cols, depth)
    rank_exprs = (
        "IF(top_place IS NULL, 'Bottom', 'Top') AS tb",
        "coalesce(top_place, bottom_place) AS place",
    )
    return leaders.selectExpr(*period_cols, "gvkey", *rank_exprs, "xval", "n_years")


def value_concentration(
    company_years: DataFrame, percents: Sequence[int] = (25, 50, 80, 90)
) -> DataFrame:
    """Count the fewest companies (``n_needed``) that account for each percentage of value 'created' and 'destroyed'.

    Returns rows for each year, plus all-years rows with a null year.
    """
    lifetime_totals = company_years.groupBy("gvkey").agg(
        precise_sum("xval").alias("xval")
    )
    totals = company_years.select("gvkey", "year", "xval").unionByName(
        lifetime_totals, allowMissingColumns=True
    )
    contributions = totals.filter("xval != 0").selectExpr(
        "year",
        "IF(xval > 0, 'created', 'destroyed') AS side",
        "gvkey",
        "abs(xval) AS size",
    )
    return (
        number_rows(
            contributions,
            by=["year", "side"],
            order=[F.desc("size"), "gvkey"],
            amount="size",
        )
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .filter("running_total * 100 >= pct * group_total OR place = group_size")
        .groupBy("year", "side", "pct")
        .agg(
            F.expr("min(place) AS n_needed"),
            F.expr("max(group_size) AS n_side"),
            F.expr("max(group_total) AS side_total"),
        )
    )


def performance_persistence(
    company_years: DataFrame, period_years: int = 5
) -> DataFrame:
    """Compute the transition matrix of value quintiles (1 = best) between consecutive periods.

    A period is identified by its first year, a multiple of ``period_years``. A null ``to_quintile`` means the company
    is absent from the next period. ``share`` is the fraction of the companies in ``from_quintile``.
    """
    period_start = F.col("year") - F.pmod("year", F.lit(period_years))
    totals = company_years.groupBy(period_start.alias("period"), "gvkey").agg(
        precise_sum("xval").alias("xval")
    )
    # One row per calendar period, so it is safe to broadcast.
    periods_with_successor = company_years.select(
        (period_start - period_years).alias("period")
    ).distinct()
    next_period_window = (
        Window.partitionBy("gvkey")
        .orderBy("period")
        .rangeBetween(period_years, period_years)
    )
    return (
        number_rows(totals, by=["period"], order=[F.desc("xval"), "gvkey"])
        .withColumn("from_quintile", quantile_class(5))
        .withColumn("to_quintile", F.max("from_quintile").over(next_period_window))
        .groupBy("period", "from_quintile", "to_quintile")
        .agg(F.expr("count(*) AS n_companies"))
        .withColumn(
            "share",
            F.expr(
                "n_companies / sum(n_companies) OVER (PARTITION BY period, from_quintile)"
            ),
        )
        .join(F.broadcast(periods_with_successor), "period", "left_semi")
    )


def _add_average_ranks(companies: DataFrame) -> DataFrame:
    """Rank companies within their sector ``by_value`` and ``by_return``, assigning ties their average rank."""
    scores = companies.unpivot(["gvkey", "sector"], ["xval", "ler"], "measure", "score")
    rank_ranges = add_rank_range(
        scores, by=["sector", "measure"], value="score", name="gvkey"
    )
    ranked = rank_ranges.withColumn("rank", F.expr("(first_place + last_place) / 2"))
    return ranked.groupBy("sector", "gvkey").agg(
        F.expr("max(rank) FILTER (WHERE measure = 'xval') AS by_value"),
        F.expr("max(rank) FILTER (WHERE measure = 'ler') AS by_return"),
    )


def value_return_rank_agreement(labelled: DataFrame, top: int = 10) -> DataFrame:
    """Compute Spearman's ``rho`` between lifetime dollar value and lifetime excess return for each sector.

    ``top_overlap`` counts the companies ranked ``top`` or better on both measures.
    """
    companies = labelled.groupBy("gvkey").agg(
        *latest_values("year", "sector"),
        *(
            F.round(precise_sum(measure), 9).alias(measure)
            for measure in ("xval", "ler")
        ),
    )
    # Spark's built-in corr raises an error for constant ranks, where the result should be null.
    corr_expr = "try_divide(covar_pop(by_value, by_return), sqrt(var_pop(by_value) * var_pop(by_return)))"
    by_sector = _add_average_ranks(companies).groupBy("sector")
    return by_sector.agg(
        F.expr("count(*) AS nco"),
        F.expr(f"IF(abs({corr_expr}) > 1, signum({corr_expr}), {corr_expr}) AS rho"),
        F.count_if(F.greatest("by_value", "by_return") <= top).alias("top_overlap"),
    )
