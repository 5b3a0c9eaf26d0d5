"""Row-level data quality checks for the final company-year table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.operators.returns import add_lag_columns
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

# Violation predicate for each rule. A null result is not a violation.
_RULES = {
    "long_name": "length(conm) > 33",
    "bad_country": r"loc NOT RLIKE r'\A[A-Z]{3}\z'",
    "bad_industry": "gsubind NOT BETWEEN 10000000 AND 99999999",
    "bad_months": "nmo NOT BETWEEN 1 AND 12",
    "bad_cap": "mcbeg <= 0 OR mcend <= 0",
    "cap_break": "prev_year = year - 1 AND prev_nmo = 12 AND nmo = 12"
    " AND abs(mcbeg - prev_mcend) > 1e-9 * greatest(abs(mcbeg), abs(prev_mcend))",
}


def _find_double_counted_rows(company_years: DataFrame) -> DataFrame:
    """Find rows whose metrics are duplicated under one or more other ids, and report the lowest other id for each."""
    metrics = company_years.filter("mcbeg > 0").selectExpr(
        "gvkey", "struct(year, ler, mcbeg, mcend, nmo) AS figures"
    )
    id_bounds = metrics.groupBy("figures").agg(
        F.expr("min(gvkey) AS least"), F.expr("max(gvkey) AS greatest")
    )
    duplicates = metrics.join(
        broadcast_if_small(id_bounds.filter("least < greatest")), "figures"
    ).filter("gvkey > least")
    higher_ids = checkpoint(duplicates.select("figures", "gvkey", "least"))
    min_ids = higher_ids.groupBy("figures", "least").agg(F.min("gvkey"))
    return higher_ids.union(min_ids).selectExpr(
        "gvkey", "figures.year", "'double_counted' AS rule", "least AS other_gvkey"
    )


def find_rule_violations(company_years: DataFrame) -> DataFrame:
    """Return one row per company-year and violated ``rule``.

    The rules check column formats, market cap continuity between consecutive full years, and metrics duplicated under
    ``other_gvkey``, as when one business is listed under two ids.
    """
    failed_rules = F.array_compact(
        F.array(
            *(F.when(F.expr(predicate), rule) for rule, predicate in _RULES.items())
        )
    )
    with_lags = add_lag_columns(
        company_years, ["gvkey"], "year", ("year", "nmo", "mcend")
    )
    violations = with_lags.select(
        "gvkey", "year", F.explode(failed_rules).alias("rule")
    )
    return violations.unionByName(
        _find_double_counted_rows(company_years), allowMissingColumns=True
    )
