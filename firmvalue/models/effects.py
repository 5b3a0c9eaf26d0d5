"""Company and industry-year fixed effects, fitted jointly by least squares.

Demeaning by company leaves one small linear system per industry, with one equation per year. Spark aggregates these
normal equations over the companies, so the fit is exact and needs no iteration, regardless of industry size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.numbers import industry_group
from firmvalue.parallel import register_pickle_by_value
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

register_pickle_by_value(__name__)


def _build_normal_equations(companies: DataFrame) -> DataFrame:
    """Return the matrix entry ``weight`` per industry and pair of years, with the right-hand side on the diagonal.

    Companies with the same set of years contribute the same entries, so they are aggregated before exploding to pairs.
    """
    year_set_totals = (
        companies.selectExpr(
            "industry", "history.year AS years", "mean_ler", "inline(history)"
        )
        .groupBy("industry", "years", "year")
        .agg(
            F.expr("count(*) AS companies"), F.expr("sum(ler - mean_ler) AS deviation")
        )
    )
    return (
        year_set_totals.withColumn("other_year", F.explode("years"))
        .groupBy("industry", "year", "other_year")
        .agg(
            F.expr(
                "sum(companies * (IF(year = other_year, 1, 0) - 1 / size(years))) AS weight"
            ),
            F.expr("sum(IF(year = other_year, deviation, 0)) AS deviation"),
        )
    )


def _solve_industry(equations: pa.Table) -> pa.Table:
    """Solve for one industry's year effects. Only differences are identified, so return the minimum-norm solution."""
    years, row_idx = np.unique(equations["year"].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(years), len(years)))
    matrix[row_idx, np.searchsorted(years, equations["other_year"].to_numpy())] = (
        equations["weight"].to_numpy()
    )
    effects = np.linalg.lstsq(
        matrix, np.bincount(row_idx, equations["deviation"].to_numpy()), rcond=1e-12
    )[0]
    effect_by_year = pa.MapArray.from_arrays([0, len(years)], years, effects)
    return pa.table(
        {"industry": equations["industry"].slice(0, 1), "year_effect": effect_by_year}
    )


def fit_company_industry_effects(company_years: DataFrame) -> DataFrame:
    """Fit ``ler`` as a company effect plus an industry-year effect, and return each row's fitted value and residual.

    Each company is assigned the industry of its latest year. Companies without an industry are pooled into one group.
    """
    companies = checkpoint(
        company_years.groupBy("gvkey").agg(
            F.coalesce(
                F.max_by(industry_group(), "year").cast("string"), F.lit("none")
            ).alias("industry"),
            F.expr("avg(ler) AS mean_ler"),
            F.expr("sort_array(collect_list(struct(year, ler))) AS history"),
        )
    )
    equations = _build_normal_equations(companies).groupBy("industry")
    industry_effects = equations.applyInArrow(
        _solve_industry, "industry string, year_effect map<int, double>"
    )
    return (
        companies.join(broadcast_if_small(industry_effects), "industry")
        .withColumn(
            "effect", F.expr("transform(history.year, year -> year_effect[year])")
        )
        .withColumn(
            "company_effect",
            F.expr("mean_ler - aggregate(effect, 0D, (a, b) -> a + b) / size(effect)"),
        )
        .selectExpr("gvkey", "company_effect", "inline(arrays_zip(history, effect))")
        .withColumn("fitted", F.expr("company_effect + effect"))
        .selectExpr(
            "gvkey",
            "history.year",
            "fitted",
            "history.ler - fitted AS residual",
            "company_effect",
        )
    )
