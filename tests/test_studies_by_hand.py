"""Edge-case tests for the analytics, using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from math import log

from pytest import approx

from firmvalue import BuildConfig, labelled_years, schemas
from firmvalue.analytics import attribution, benchmarks, rankings, summaries
from firmvalue.operators.fx import price_at_asof_rate
from firmvalue.plans.variants import AllIssuesBuild
from tests.tables import (
    InMemorySource,
    make_usd_market,
    make_dataframe,
    collect_sorted_tuples,
)

YEARS_SCHEMA = "gvkey string, year int, xval double"


def test_asof_rate_looks_back_at_most_seven_days_and_never_forward(spark):
    day = date(2019, 1, 10)
    rates = make_dataframe(
        spark,
        schemas.FX_RATES,
        [(day, "USD", 2, None), (day, "EUR", 1, None), (day, "EUR", 8, None)],
    )
    quotes = [
        {"datadate": day.replace(day=n), "curcdd": "EUR", "prccd": 12.0}
        for n in (9, 10, 17, 18)
    ]
    priced = price_at_asof_rate(
        make_dataframe(spark, schemas.DAILY_QUOTES, quotes), rates
    ).orderBy("datadate")
    assert [row[-3:] for row in priced.collect()] == [
        (None,) * 3,
        (day, 4, 3),
        (day, 4, 3),
        (None,) * 3,
    ]


def test_currency_depreciation_offsets_local_gain(spark):
    rows = [
        (201811, "EUR", 1, 10),
        (201812, "EUR", 2, 15),
        (201901, "USD", 1, 20),
        (201902, "USD", 1, 10),
    ]
    monthly_df = make_dataframe(
        spark, "month int, curcd string, usdconv double, adj double", rows
    )
    attribution_df = attribution.currency_attribution(
        monthly_df.selectExpr("*", "'A' AS gvkey", "'01' AS iid", "1D AS mcend")
    )
    assert collect_sorted_tuples(attribution_df.drop("gvkey")) == [
        approx((2018, 1, log(1.5), log(0.5), log(3))),
        approx((2019, 1, log(0.5), 0, log(0.5))),
    ]


def test_industry_benchmark_is_cap_weighted_and_falls_back_to_market_for_zero_cap(
    spark,
):
    rows = [
        ("A", 10100000, 0.4, 1),
        ("B", 10109999, 0, 3),
        ("C", None, 0.25, 2),
        ("D", 20100000, 0.9, 0),
    ]
    panel = make_dataframe(
        spark, "gvkey string, gsubind int, tsr double, mcbeg double", rows
    )
    attribution_df = attribution.industry_benchmark_value(
        panel.selectExpr("*", "201901 month", "0.05D mkttsr", "2D delta")
    )
    assert [row[2:] for row in collect_sorted_tuples(attribution_df)] == [
        approx(row) for row in [(0.6, 0.1), (-0.6, 0.3), (0, 0.8), (0, 0)]
    ]


def test_beta_requires_24_months_and_nonzero_market_variance(spark):
    market_returns = [0.1, 0.1, -0.1, -0.1] * 6
    noise = [0.03, -0.03] * 12
    observations = [
        (market, 0.01 + 2 * market + error)
        for market, error in zip(market_returns, noise)
    ]
    rows = (
        [("A", *obs) for obs in observations]
        + [("B", *obs) for obs in observations[1:]]
        + [("C", 0.1, 0.2)] * 24
    )
    betas = attribution.market_betas(
        make_dataframe(spark, "gvkey string, mkttsr double, tsr double", rows)
    )
    assert collect_sorted_tuples(betas) == [
        ("A", 24, approx(0.01), approx(2), approx(0.03 * (24 / 22) ** 0.5))
    ]


def test_tie_at_decile_boundary_is_broken_by_company_id(spark):
    rows = [
        ("A", 0.1, 0.5),
        ("B", 0.1 + 0.2, 0.1),
        ("C", 0.3, 0.7),
        ("Z", 0, 9),
        *((f"D{n}", 9, 0) for n in range(8)),
    ]
    panel = make_dataframe(
        spark, "gvkey string, mcbeg double, tsr double", rows
    ).selectExpr("*", "1 month", "tsr xval")
    deciles = collect_sorted_tuples(benchmarks.size_decile_returns(panel).drop("month"))
    assert deciles[:2] == [
        approx((1, 2, 0.4, 0.2, 0.3, 0.6)),
        approx((2, 1, 0.3, 0.7, 0.7, 0.7)),
    ]
    assert [row[:2] for row in deciles[2:]] == [(decile, 1) for decile in range(3, 11)]


def test_rolling_leaders_cover_every_complete_window(spark):
    rows = [
        ("A", 2001, 5),
        ("B", 2002, 2),
        ("B", 2005, 3),
        ("C", 2003, 1),
        ("D", 2006, -4),
    ]
    leaders = rankings.rolling_period_leaders(
        make_dataframe(spark, YEARS_SCHEMA, rows), depth=1
    )
    assert collect_sorted_tuples(leaders) == [
        (2001, 2005, "A", "Top", 1, 5, 1),
        (2001, 2005, "B", "Top", 1, 5, 2),
        (2001, 2005, "C", "Bottom", 1, 1, 1),
        (2002, 2006, "B", "Top", 1, 5, 2),
        (2002, 2006, "D", "Bottom", 1, -4, 1),
    ]


def test_concentration_thresholds_are_inclusive(spark):
    rows = [
        ("A", 1, 5),
        ("B", 1, 3),
        ("C", 1, 1),
        ("D", 1, 1),
        ("E", 1, 0),
        ("A", 2, -5),
    ]
    counts_by_group = {}
    for year, side, _, count, companies, total in collect_sorted_tuples(
        rankings.value_concentration(make_dataframe(spark, YEARS_SCHEMA, rows))
    ):
        counts_by_group.setdefault((year, side, companies, total), []).append(count)
    assert counts_by_group == {
        (None, "created", 3, 5): [1, 1, 2, 3],
        (1, "created", 4, 10): [1, 1, 2, 3],
        (2, "destroyed", 1, 5): [1, 1, 1, 1],
    }


def test_quintile_transitions_require_next_period(spark):
    rows = [(name, 2004, 1) for name in "ABCDEF"] + [
        ("A", 2005, 1),
        ("F", 2009, 2),
        ("A", 2015, 1),
    ]
    assert collect_sorted_tuples(
        rankings.performance_persistence(make_dataframe(spark, YEARS_SCHEMA, rows))
    ) == [
        (2000, 1, None, 1, 0.5),
        (2000, 1, 3, 1, 0.5),
        *((2000, quintile, None, 1, 1) for quintile in (2, 3, 4)),
        (2000, 5, 1, 1, 1),
    ]


def test_tied_companies_get_average_rank(spark):
    rows = [
        ("A", "S", 3, 0.1 + 0.2),
        ("B", "S", 2, 0.3),
        ("C", "S", 1, 0),
        ("D", None, 1, 1),
    ]
    labelled = make_dataframe(
        spark, "gvkey string, sector string, xval double, ler double", rows
    ).selectExpr("*", "1 year")
    # Sector S ranks 1, 2, 3 by value and 1.5, 1.5, 3 by return, so no company ranks first on both.
    agreement = rankings.value_return_rank_agreement(labelled, top=1)
    assert collect_sorted_tuples(agreement) == [
        (None, 1, None, 1),
        ("S", 3, approx(0.75**0.5), 0),
    ]


def test_cube_distinguishes_null_sector_from_subtotal(spark):
    rows = [("A", 1, 3, "X", None), ("A", 2, -1, "X", None), ("B", 1, -2, "X", "S")]
    cube = summaries.country_sector_cube(
        make_dataframe(spark, f"{YEARS_SCHEMA}, country string, sector string", rows)
    )
    assert collect_sorted_tuples(cube.filter("grain IN ('all', 's')")) == [
        ("all", None, None, None, 3, -3, 3, 2),
        ("s", None, None, None, 3, -1, 2, 1),
        ("s", None, None, "S", 0, -2, 1, 1),
    ]
    rows_by_grain = {
        "all": 1,
        "c": 1,
        "s": 2,
        "y": 2,
        "cs": 2,
        "yc": 2,
        "ys": 3,
        "ycs": 3,
    }
    assert dict(cube.groupBy("grain").count().collect()) == rows_by_grain


def test_all_issues_build_applies_weights_and_size_floor_per_issue(spark):
    prices = {
        ("A", "01"): [1, 1],
        ("A", "02"): [1, 2],
        ("B", "01"): [2, 2],
        ("C", "01"): [0.06] * 2,
    }
    source = make_usd_market(spark, prices | {("C", "02"): [0.06, 0.09]})
    # The market gains 1 on an opening market cap of 4, so A's excess value is 1 - 2 / 4.
    company_years = AllIssuesBuild.from_source(
        source, BuildConfig(years=(2018, 2018)), labels=()
    ).company_years
    assert collect_sorted_tuples(company_years) == [
        ("A", 2018, 0.5, 2, 2),
        ("B", 2018, -0.5, 1, 1),
    ]


def test_leave_one_out_benchmark_is_accurate_even_with_dominant_company(spark):
    rows = [
        ("A", 1, 0.5, 1, 0.2),
        ("B", 1, 0.1, 3, 0.2),
        ("C", 1, 9, 0, 0.2),
        ("A", 2, 0.3, 1, 0.3),
    ]
    rows += [("giant", 3, 0, 1e4 + 0.1, 0), ("speck", 3, 1, 1e-12, 0)]
    panel = make_dataframe(
        spark, "gvkey string, month int, tsr double, mcbeg double, mkttsr double", rows
    )
    impact = collect_sorted_tuples(
        benchmarks.exclusion_impact(panel.selectExpr("*", "2D AS delta"))
    )
    expected = [
        (2, 0.1, 1.1 / 1.2, 0.6),
        (1, 0.3, 1.5 / 1.2, 0.6),
        (1, 0, 1, 0),
        (1, 1, 2, 0),
        (1, 0, 1, 0),
    ]
    assert [row[1:] for row in impact] == [approx(row, abs=1e-9) for row in expected]


def test_sector_bridge_distinguishes_company_moves_from_relabelling(spark):
    rows = [
        ("A", 1, 1, 2540),
        ("A", 2, 2, 5020),
        ("B", 1, 4, 2540),
        ("B", 2, 8, 7777),
        ("C", 2, 16, None),
    ]
    company_years = make_dataframe(spark, f"{YEARS_SCHEMA}, code int", rows).selectExpr(
        "*", "code * 10000 AS gsubind", "'' AS loc"
    )
    labelled = labelled_years(
        InMemorySource(spark, {"sectors": [(2540, "Old"), (5020, "New")]}),
        company_years,
        retired={},
    )
    assert collect_sorted_tuples(
        summaries.sector_value_bridge(labelled, retired={2540: "New"}).drop(
            "n_rows", "nco"
        )
    ) == [
        (None, None, "unchanged", 8),
        ("New", "New", "unchanged", 2),
        ("Not recorded", "Not recorded", "unchanged", 16),
        ("Old", None, "moved", 4),
        ("Old", "New", "relabelled", 1),
    ]
    assert collect_sorted_tuples(
        summaries.sector_value_bridge(labelled, (1, 1), {})
    ) == [("Old", "Old", "unchanged", 2, 2, 5)]
