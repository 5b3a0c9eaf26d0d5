"""Tests for the shuffle behaviour of a build over all share issues. All companies are fictional."""

from __future__ import annotations

from firmvalue.plans.variants import AllIssuesBuild
from tests.plans import recorded_plans, find_shuffles_with_columns
from tests.tables import make_usd_market, collect_sorted_tuples


def test_shuffles_once_and_keeps_all_issues_of_companies_with_a_large_issue(spark):
    prices = {
        ("A", "01"): [1, 2],
        ("A", "02"): [0.02, 0.03],
        ("B", "01"): [0.06, 0.07],
        ("B", "02"): [0.06, 0.07],
    }
    with recorded_plans() as plans:
        company_years_df = AllIssuesBuild.from_source(
            make_usd_market(spark, prices), labels=()
        ).company_years
    assert len(find_shuffles_with_columns(plans, "gvkey", "month")) == 1
    assert collect_sorted_tuples(company_years_df, "gvkey", "n_issues") == [("A", 2)]
