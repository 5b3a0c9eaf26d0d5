"""Test the build against a small hand-computed market, along with its edge cases and invariants."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from firmvalue import Build, BuildConfig, schemas
from firmvalue.analytics.spells import value_decomposition
from firmvalue.errors import MarketIndexError, ZeroSumError
from firmvalue.operators import cleaning, fx
from firmvalue.operators.checks import check_zero_sum, compute_yearly_balance
from firmvalue.plans import variants
from firmvalue.plans.build import clean_usd_quotes
from firmvalue.plans.staging import build_staged_datasets
from tests.compare import assert_same_rows
from tests.tables import make_dataframe, collect_sorted_tuples

CONFIG = BuildConfig(
    years=(2018, 2019), excluded_companies=("123916",), excluded_countries=("BRA",)
)

# 000001 splits in January and has a second issue. 000003 has an incomplete December quote. The rest are filtered out.
NORTH_AMERICAN_QUOTES = """
    gvkey,iid,datadate,ajexm,curcdm,prccm,trfm,cshom,conm,gsubind,loc
    000001,01,2018-11-30,2,USD,10,1,1e9,ALPHA INC,45103010,USA
    000001,01,2018-12-31,2,USD,12,1,1e9,ALPHA INC,45103010,USA
    000001,02,2018-12-31,1,USD,99,1,1e9,ALPHA INC,45103010,USA
    000001,01,2019-01-31,1,USD,6,1,2e9,ALPHA INC,45103010,USA
    000001,01,2019-02-28,1,USD,6.6,1,2e9,ALPHA INC,45103010,USA
    000003,01,2018-11-30,1,USD,5,1,1e9,GAMMA LTD,NA,NA
    000003,01,2018-12-31,1,USD,5,NA,1e9,GAMMA LTD,NA,NA
    000003,01,2019-01-31,1,USD,5,1,1e9,GAMMA LTD,NA,NA
    000003,01,2019-02-28,1,USD,4,1,1e9,GAMMA LTD,NA,NA
    000004,01,2018-11-30,1,USD,1,1,1e6,TINY CO,10101010,USA
    000004,01,2018-12-31,1,USD,2,1,1e6,TINY CO,10101010,USA
    000006,01,2018-11-30,1,USD,0.005,1,1e11,PENNY CO,10101010,USA
    000006,01,2018-12-31,1,USD,0.006,1,1e11,PENNY CO,10101010,USA
    123916,01,2018-11-30,1,USD,10,1,1e9,BLOCKED CO,10101010,USA
    123916,01,2018-12-31,1,USD,90,1,1e9,BLOCKED CO,10101010,USA
"""
# 000002 pays a dividend in January, and the euro's depreciation offsets its February gain.
GLOBAL = """
    gvkey,iid,datadate,ajexdi,curcdd,prccd,trfd,cshoc,conm,gsubind,loc
    000002,01W,2018-11-30,1,EUR,20,1,1e9,BETA AG,25401020,DEU
    000002,01W,2018-12-31,1,EUR,18,1,1e9,BETA AG,25401020,DEU
    000002,01W,2019-01-31,1,EUR,18,1.05,1e9,BETA AG,25401020,DEU
    000002,01W,2019-02-28,1,EUR,19.8,1.05,1e9,BETA AG,25401020,DEU
    000001,01,2019-02-28,1,USD,77,1,2e9,ALPHA INC,45103010,USA
    000005,01W,2018-11-30,1,USD,10,1,1e9,DELTA SA,10101010,BRA
    000005,01W,2018-12-31,1,USD,30,1,1e9,DELTA SA,10101010,BRA
    000007,01W,2018-11-30,1,XXX,10,1,1e9,NORATE SA,10101010,FRA
    000007,01W,2018-12-31,1,XXX,30,1,1e9,NORATE SA,10101010,FRA
"""
EXCHANGE_RATES = """
    datadate,tocurd,exratd
    2018-11-30,USD,1.25
    2018-11-30,EUR,1.0
    2018-12-31,USD,1.25
    2018-12-31,EUR,1.0
    2019-01-15,EUR,1.0
    2019-01-31,USD,1.25
    2019-01-31,EUR,1.0
    2019-02-28,USD,1.25
    2019-02-28,EUR,1.1
"""
EXPECTED_COMPANY_YEARS = [
    ("000001", 2018, "ALPHA INC", "USA", 45103010, 2.142857143, 0.196710294, 10, 12, 1),
    (
        "000001",
        2019,
        "ALPHA INC",
        "USA",
        45103010,
        0.718759114,
        0.058171349,
        12,
        13.2,
        2,
    ),
    (
        "000002",
        2018,
        "BETA AG",
        "DEU",
        25401020,
        -2.142857143,
        -0.090971778,
        25,
        22.5,
        1,
    ),
    (
        "000002",
        2019,
        "BETA AG",
        "DEU",
        25401020,
        0.269176720,
        0.011651334,
        22.5,
        22.5,
        2,
    ),
    ("000003", 2019, "GAMMA LTD", None, None, -0.987935835, -0.228194067, 5, 4, 1),
]


def drop_lines_containing(text: str, substring: str) -> str:
    return "\n".join(line for line in text.splitlines() if substring not in line)


@pytest.fixture(scope="module")
def stage(spark):
    def make_staged_datasets(
        north_american=NORTH_AMERICAN_QUOTES, global_feed=GLOBAL, rates=EXCHANGE_RATES
    ):
        csv_by_name = {"na": north_american, "global": global_feed, "fx": rates}
        return {
            name: make_dataframe(spark, schemas.STAGED[name], text)
            for name, text in csv_by_name.items()
        }

    return make_staged_datasets


@pytest.fixture(scope="module")
def worked_example(stage):
    return Build.from_staged(stage(), CONFIG)


def test_row_counts_after_each_step(stage, worked_example):
    assert clean_usd_quotes(stage(), CONFIG).count() == 15
    assert worked_example.company_months.count() == 11
    assert worked_example.returns.count() == 7


def test_market(spark, worked_example):
    expected = make_dataframe(
        spark,
        "month int, mcbeg double, usdtsr double, mkttsr double, mktindex double, mcindex double, delta double",
        [
            (201812, 35.0, -0.5, -1 / 70, 0.985714286, 0.985714286, 1.0),
            (201901, 34.5, 1.125, 3 / 92, 1.017857143, 1.128571429, 0.968421053),
            (201902, 39.5, 0.2, 2 / 395, 1.023010850, None, 0.963542357),
        ],
    )
    assert_same_rows(worked_example.market.select(expected.columns), expected)


def test_panel(spark, worked_example):
    expected = make_dataframe(
        spark,
        "gvkey string, month int, tsr double, ler double, xval double, cf double, xval_cash double, mcadj double",
        [
            ("000001", 201812, 0.2, 0.196710294, 2.142857143, 0, 0, 10),
            ("000001", 201901, 0, -0.032088315, -0.378947368, 0, 0, 11.621052632),
            ("000001", 201902, 0.1, 0.090259664, 1.097706483, 0, 0, 11.562508286),
            ("000002", 201812, -0.1, -0.090971778, -2.142857143, 0, 0, 25),
            (
                "000002",
                201901,
                0.05,
                0.016701850,
                0.378947368,
                1.125,
                1.089473684,
                21.789473684,
            ),
            ("000002", 201902, 0, -0.005050516, -0.109770648, 0, 0, 21.679703036),
            ("000003", 201902, -0.2, -0.228194067, -0.987935835, 0, 0, 4.817711786),
        ],
    )
    assert_same_rows(worked_example.panel.select(expected.columns), expected)


def test_company_years(spark, worked_example):
    assert_same_rows(
        worked_example.company_years,
        make_dataframe(spark, schemas.COMPANY_YEARS, EXPECTED_COMPANY_YEARS),
    )


def test_lifetimes(spark, worked_example):
    expected = make_dataframe(
        spark,
        "value_rank bigint, gvkey string, xval double, first_year int, nmo bigint, er double, cum_xval double",
        [
            (1, "000001", 2.861616257, 2018, 3, 0.290308896, 2.861616257),
            (2, "000003", -0.987935835, 2019, 1, None, 1.873680423),
            (3, "000002", -1.873680423, 2018, 3, -0.076256132, 0),
        ],
    )
    assert_same_rows(worked_example.lifetimes.select(expected.columns), expected)


def test_build_is_invariant_to_row_order_duplicates_and_base_currency(spark, stage):
    staged = {name: df.union(df).repartition(5) for name, df in stage().items()}
    staged["fx"] = staged["fx"].withColumn("exratd", F.expr("exratd * month(datadate)"))
    company_years = Build.from_staged(staged, CONFIG).company_years
    assert_same_rows(
        company_years,
        make_dataframe(spark, schemas.COMPANY_YEARS, EXPECTED_COMPANY_YEARS),
    )


def test_company_year_uses_latest_name_even_if_null(stage):
    staged = stage(NORTH_AMERICAN_QUOTES.replace("6.6,1,2e9,ALPHA INC", "6.6,1,2e9,NA"))
    company_years = Build.from_staged(staged, CONFIG).company_years.filter(
        "gvkey = '000001'"
    )
    assert collect_sorted_tuples(company_years, "year", "conm") == [
        (2018, "ALPHA INC"),
        (2019, None),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {
            "global_feed": GLOBAL
            + "000002,02W,2019-01-15,1,EUR,18,1,1e9,BETA AG,25401020,DEU"
        },
        {"rates": EXCHANGE_RATES.replace("2018-11-30,EUR,1.0", "2018-11-30,EUR,0")},
        {"rates": EXCHANGE_RATES + "2018-11-30,EUR,nan"},
    ],
    ids=["date without a dollar rate", "zero rate", "unusable second rate"],
)
def test_company_is_excluded_if_any_quote_has_unknown_usd_value(stage, change):
    company_months = Build.from_staged(stage(**change), CONFIG).company_months
    assert {row.gvkey for row in company_months.collect()} == {"000001", "000003"}


def test_conflicting_fx_rates_behave_as_one_quote_per_rate(stage):
    """000008 meets the size floor only at the lowest rate, and a negative share count reverses the rate selection."""
    rates = (
        EXCHANGE_RATES + "2018-11-30,EUR,4.0\n2018-11-30,USD,2.5\n2018-12-31,EUR,2.0"
    )
    quotes = (
        GLOBAL
        + "000008,01W,2018-11-30,1,EUR,1,1,4e7,EDGE,NA,NA\n000008,01W,2018-12-31,1,EUR,1,1,-8,EDGE,NA,NA"
    )
    company_months = Build.from_staged(
        stage(global_feed=quotes, rates=rates), CONFIG
    ).company_months
    assert collect_sorted_tuples(
        company_months.filter("gvkey = '000008'"), "month", "usdconv"
    ) == [(201811, 3.2), (201812, 0.8)]


def test_unselected_issue_can_satisfy_size_screen(stage):
    staged = stage(
        NORTH_AMERICAN_QUOTES
        + "000004,09,2018-12-31,1,USD,100,1,1e6,TINY CO,10101010,USA"
    )
    company_months = Build.from_staged(staged, CONFIG).company_months.filter(
        "gvkey = '000004'"
    )
    assert collect_sorted_tuples(company_months, "month", "iid") == [
        (201811, "01"),
        (201812, "01"),
    ]


def test_returns_span_month_missing_for_all_companies(stage):
    staged = stage(
        drop_lines_containing(NORTH_AMERICAN_QUOTES, "2019-01"),
        drop_lines_containing(GLOBAL, "2019-01"),
    )
    february_returns = Build.from_staged(staged, CONFIG).returns.filter(
        "month = 201902"
    )
    assert collect_sorted_tuples(february_returns, "gvkey", "monthno", "tsr") == [
        ("000001", 2, pytest.approx(0.1)),
        ("000002", 2, pytest.approx(0.05)),
    ]


def test_selected_issue_change_drops_both_adjacent_returns(stage):
    returns = Build.from_staged(
        stage(drop_lines_containing(NORTH_AMERICAN_QUOTES, "000001,01,2018-12")), CONFIG
    ).returns
    assert collect_sorted_tuples(returns.filter("gvkey = '000001'"), "month") == [
        (201902,)
    ]


@pytest.mark.parametrize(
    ("config", "month"),
    [
        (replace(CONFIG, base_year=2019), "201912"),
        (replace(CONFIG, size_floor=1e6), "201812"),
    ],
)
def test_market_index_error_reports_missing_base_month(stage, config, month):
    with pytest.raises(MarketIndexError, match=month):
        Build.from_staged(stage(), config).company_years.collect()


def test_build_raises_on_month_with_zero_market_cap(stage):
    zero_share_quotes = NORTH_AMERICAN_QUOTES.replace("USD,10,1,1e9", "USD,10,1,0")
    with pytest.raises(MarketIndexError, match=r"no capital.*201812"):
        Build.from_staged(
            stage(zero_share_quotes, drop_lines_containing(GLOBAL, "2018-11")), CONFIG
        ).market.collect()


def test_cleaning_rule_boundaries(spark):
    quotes = make_dataframe(
        spark,
        "gvkey string, loc string, datadate date, prcc double, ajex double, trf double, csho double, verdict string",
        """
        gvkey,loc,datadate,prcc,ajex,trf,csho,verdict
        NA,NA,2017-12-01,0.01,0.01,0.01,0,kept
        000001,USA,2019-12-31,1,1,1,1,kept
        000001,USA,2017-11-30,1,1,1,1,too early
        000001,USA,2020-01-01,1,1,1,1,too late
        000001,USA,2019-01-31,nan,1,1,1,no price
        000001,USA,2019-01-31,1,NA,1,1,no factor
        000001,USA,2019-01-31,1,1,1,nan,no shares
        000001,USA,2019-01-31,1,1,0.009,1,imprecise
        """,
    )
    assert collect_sorted_tuples(
        quotes.filter(cleaning.is_usable(CONFIG)), "verdict"
    ) == [("kept",), ("kept",)]


def test_rate_ranges_match_aggregated_cross_rates(sample):
    rates = sample.table("fx_rates")
    grouped_rates = fx.usd_cross_rates(rates).groupBy(fx.RATE_KEY)
    expected = grouped_rates.agg(
        F.expr("min(usdconv) AS lowest"),
        F.expr("max(usdconv) AS highest"),
        F.expr("any(usdconv IS NULL) AS has_gap"),
    )
    assert_same_rows(fx.usd_rate_ranges(rates), expected, tolerance=0)


@pytest.mark.parametrize("bad", [1e-6, None, float("nan"), float("inf")])
def test_zero_sum_error_reports_unbalanced_year(spark, bad):
    company_years = make_dataframe(
        spark,
        "year int, xval double",
        [(2018, 1.0), (2018, -1.0), (2019, 2.0), (2019, -2.0), (2019, bad)],
    )
    assert collect_sorted_tuples(
        compute_yearly_balance(company_years), "year", "ok"
    ) == [(2018, True), (2019, False)]
    with pytest.raises(ZeroSumError, match="in 2019"):
        check_zero_sum(company_years)


def test_zero_sum_tolerance_scales_with_gross_value(spark):
    check_zero_sum(
        make_dataframe(
            spark, "year int, xval double", [(2018, 1e6), (2018, -1e6), (2018, 1e-7)]
        )
    )


def test_every_month_sums_to_zero(sample_build):
    totals = sample_build.panel.groupBy("month").sum("xval")
    assert max(abs(total) for _, total in totals.collect()) < 1e-9


def test_excess_value_equals_net_present_value(sample_build):
    """Unlike the zero-sum check, this identity fails if the discount factor is compounded incorrectly."""
    spells = value_decomposition(sample_build.panel)
    assert spells.filter("abs(xval - (closing - opening + cash)) > 1e-8").isEmpty()
    assert spells.agg(F.sum("n_months")).first()[0] == sample_build.panel.count()


def test_changing_base_year_only_rescales_excess_value(sample, sample_build):
    factor = 1 / sample_build.market.filter("month = 201012").first().delta
    rescaled = sample_build.company_years.withColumn("xval", F.col("xval") * factor)
    assert_same_rows(
        Build.from_source(sample, BuildConfig(base_year=2010)).company_years, rescaled
    )


def test_parameter_sweep_matches_separate_builds(sample):
    sweep_results = variants.parameter_sweep(build_staged_datasets(sample))
    for name, config in variants.STANDARD_SCENARIOS.items():
        company_years = Build.from_source(sample, config).company_years
        totals = company_years.groupBy("gvkey").agg(
            *(F.sum(measure).alias(measure) for measure in ("xval", "ler", "nmo"))
        )
        assert_same_rows(
            sweep_results.filter(F.col("scenario") == name).drop("scenario"), totals
        )


def test_parameter_sweep_raises_with_failing_scenario_name(stage):
    with pytest.raises(MarketIndexError, match="scenario 'late base'"):
        variants.parameter_sweep(
            stage(), {"fine": CONFIG, "late base": replace(CONFIG, base_year=2019)}
        )
