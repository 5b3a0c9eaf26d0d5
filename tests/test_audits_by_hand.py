"""Test audit rule boundaries on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from firmvalue import Build, BuildConfig, schemas
from firmvalue.audits import (
    attrition,
    blind_spots,
    currencies,
    drift,
    quotes,
    release,
    tables,
)
from firmvalue.errors import DuplicateKeyError
from tests.tables import (
    InMemorySource,
    make_usd_market,
    make_dataframe,
    collect_sorted_tuples,
)

CONFIG = BuildConfig(years=(2018, 2018))
# Each company is named after the rule its quote fails. Where possible, the quote also fails all later rules.
ONE_QUOTE_PER_OUTCOME = {
    "monthly_quotes": """
        gvkey,iid,datadate,ajexm,curcdm,prccm,trfm,cshom,primiss,tpci
        000001,01,2016-01-31,0.001,XXX,NA,1,1e9,J,0
        000002,01,2016-01-31,0.001,XXX,NA,1,1e9,P,0
        123916,01,2016-01-31,0.001,XXX,NA,1,1e9,P,0
        123916,01,2016-01-31,0.001,USD,NA,1,1e9,P,0
        000004,01,2016-01-31,0.001,USD,NA,1,1e9,P,0
        000005,01,2016-01-31,0.001,USD,nan,1,1e9,P,0
        000006,01,2016-01-31,0.009,USD,1,1,1e9,P,0
        000007,01,2016-01-31,0.01,USD,1,1,1e9,P,0
        000007,01,2018-01-31,1,USD,1,1,99999999,P,0
        000008,01,2018-01-31,1,EUR,1,1,1e12,P,0
        000009,01,2018-01-31,1,USD,1,1,1e8,P,0
        000009,02,2018-01-31,1,USD,1,1,1,P,0
    """,
    "na_companies": """
        gvkey,conm,loc
        123916,NO RATE OR EXCLUDED,BRA
        000004,EXCLUDED COUNTRY,BRA
        000005,INCOMPLETE,USA
        000006,BELOW FLOOR,USA
        000007,EARLY OR SMALL,USA
        000008,UNVALUED,USA
        000009,ELIGIBLE,NA
    """,
    "fx_rates": "datadate,tocurd,exratd\n2016-01-31,USD,1\n2018-01-31,USD,1\n2018-01-31,USD,1\n2018-01-31,EUR,0",
}


def test_attrition_attributes_each_quote_to_first_failing_rule(spark):
    result = attrition.build_attrition(
        InMemorySource(spark, ONE_QUOTE_PER_OUTCOME), config=CONFIG
    )
    reasons_2016 = "below_floor excluded_company excluded_country incomplete no_company no_rate not_extracted outside_years"
    assert collect_sorted_tuples(result) == [
        *(("na", 2016, reason, 1, 1) for reason in reasons_2016.split()),
        ("na", 2018, "eligible", 2, 1),
        ("na", 2018, "screened_out", 2, 2),
    ]


def test_size_screen_floor_is_inclusive(spark):
    outcomes = attrition.classify_size_screen_outcomes(
        Build.from_source(InMemorySource(spark, ONE_QUOTE_PER_OUTCOME), CONFIG)
    )
    assert collect_sorted_tuples(outcomes) == [
        ("000007", 0.099999999, "too_small"),
        ("000008", None, "unvalued"),
        ("000009", 0.1, "admitted"),
    ]


def test_vendor_return_tolerance_is_half_a_percentage_point(spark):
    rows = """
        gvkey,iid,datadate,curcdm,prccm,ajexm,trfm,trt1m
        000001,01,2018-12-31,USD,100,2,1,99
        000001,01,2019-01-31,USD,55,1,1,9.5
        000001,01,2019-02-28,USD,55,1,1.2,19.49
        000001,01,2019-02-28,USD,56,1,1.2,0
        000001,01,2019-03-31,USD,110,1,1.2,nan
        000001,01,2019-04-30,EUR,10,1,1.2,0
        000001,01,2019-06-30,EUR,90,1,1.2,0
    """
    mismatches = quotes.find_vendor_return_mismatches(
        make_dataframe(spark, schemas.MONTHLY_QUOTES, rows)
    )
    assert collect_sorted_tuples(mismatches) == [
        ("000001", "01", 201902, approx(20), 19.49)
    ]


def test_month_end_flags_count_once_per_date(spark):
    rows = """
        gvkey,iid,datadate,monthend
        000001,01,2019-01-31,1
        000001,01,2019-01-31,1
        000001,01,2019-01-31,0
        000001,01,2019-02-28,NA
        000001,01,2019-03-01,1
        000001,01,2019-03-31,1
        000001,01,2019-04-29,1
        000001,01,2019-04-30,0
    """
    flag_errors = quotes.find_month_end_flag_errors(
        make_dataframe(spark, schemas.DAILY_QUOTES, rows)
    ).drop("gvkey", "iid")
    assert collect_sorted_tuples(flag_errors) == [
        (201902, "no_flag", date(2019, 2, 28), 0, None),
        (201903, "several_flags", date(2019, 3, 31), 2, date(2019, 3, 1)),
        (201904, "flag_not_last", date(2019, 4, 30), 1, date(2019, 4, 29)),
    ]


def test_detects_split_payout_and_split_with_currency_change(spark):
    rows = """
        gvkey,iid,datadate,curcdd,prccd,ajexdi,trfd
        000001,01,2010-01-04,EUR,100,2,1
        000001,01,2019-01-01,EUR,0.009,7,1
        000001,01,2019-01-02,EUR,50,1,1
        000001,01,2019-01-03,EUR,60,1,1
        000001,01,2019-01-04,EUR,60,1,1.25
        000001,01,2019-01-05,USD,60,4,1.25
    """
    assert collect_sorted_tuples(
        quotes.detect_corporate_actions(
            make_dataframe(spark, schemas.DAILY_QUOTES, rows)
        ).drop("gvkey", "iid")
    ) == [
        (date(2019, 1, 2), date(2010, 1, 4), 2, 0, 0),
        (date(2019, 1, 4), date(2019, 1, 3), 1, 0.25, 0.25),
        (date(2019, 1, 5), date(2019, 1, 4), 0.25, 0, None),
    ]


def test_ratio_of_exactly_four_is_not_flagged_as_jump(spark):
    rows = [
        ("000001", 1, 3.0000001, 1, 1, 9),
        ("000001", 2, -0.75, 4, 4, 9),
        ("000001", 3, 0, 0, 100, 9),
        ("000002", 4, 3.00001, 1, 4, 2),
        ("000002", 5, 0, 1, 0.2, -3),
        ("000002", 6, 9, 1, 100, 5),
    ]
    panel = make_dataframe(
        spark,
        "gvkey string, month int, tsr double, mcbeg double, mcend double, xval double",
        rows,
    )
    assert collect_sorted_tuples(quotes.find_suspect_companies(panel)) == [
        ("000002", 2, 2, 4, 10)
    ]


def test_fx_rate_gaps_are_limited_to_quoted_date_range(spark):
    days = {day: date(2019, 1, day) for day in range(1, 8)}
    quote_rows = [
        ("A", "EUR", 1),
        ("A", "EUR", 3),
        ("A", "EUR", 3),
        ("B", "EUR", 6),
        ("B", "XXX", 2),
        ("C", None, 2),
    ]
    rates = [(days[day], "EUR", float(day != 2), None) for day in range(1, 7)]
    rates += [(days[day], "USD", 1.0, None) for day in (1, 2, 4, 6)]
    gaps = currencies.find_fx_rate_gaps(
        make_dataframe(
            spark,
            "gvkey string, curcd string, datadate date",
            [(*row[:2], days[row[2]]) for row in quote_rows],
        ),
        make_dataframe(spark, schemas.FX_RATES, rates),
    )
    assert collect_sorted_tuples(gaps) == [
        ("EUR", days[2], days[3], 2, 2, 1),
        ("EUR", days[5], days[5], 1, 0, 0),
        ("XXX", days[2], days[2], 1, 1, 1),
    ]


def test_flags_currency_collapse_when_value_exactly_halves_year_over_year(spark):
    year_end_rates = {2015: 2.0, 2016: 4.0, 2017: 7.9, 2019: 90.0}
    rates = [
        (date(year, 12, 30), *rate, None)
        for year, ars_rate in year_end_rates.items()
        for rate in [("ARS", ars_rate), ("USD", 2)]
    ]
    rates += [(date(2016, 12, 31), "ARS", 2.0, None)]
    quote_rows = [
        (*company, "ARS", date(year, 1, 31))
        for company in [("A", "ARG"), ("B", None)] * 2
        for year in year_end_rates
    ]
    collapses = currencies.find_currency_collapses(
        make_dataframe(
            spark, "gvkey string, loc string, curcd string, datadate date", quote_rows
        ),
        make_dataframe(spark, schemas.FX_RATES, rates),
    )
    assert collect_sorted_tuples(collapses) == [
        ("ARS", 2016, None, 2, 1, False),
        ("ARS", 2016, "ARG", 2, 1, True),
    ]


def test_lookup_coverage_reports_missing_unused_and_duplicate_keys(spark):
    company_years_csv = (
        "loc,gsubind,xval\nUSA,10109999,1\nusa,25400000,2\nDEU,25401010,4\nNA,NA,8"
    )
    sectors = make_dataframe(
        spark,
        schemas.SECTOR_LOOKUP,
        [(1010, "A"), (2010, "B"), (3010, "C"), (3010, "C")],
    )
    countries = make_dataframe(
        spark, schemas.COUNTRY_LOOKUP, [("USA", "A"), ("DEU", "B"), ("DEU", "C")]
    )
    assert collect_sorted_tuples(
        tables.lookup_coverage(
            make_dataframe(spark, schemas.COMPANY_YEARS, company_years_csv),
            sectors,
            countries,
        )
    ) == [
        ("countries", "DEU", "repeated", 2, 1, 4),
        ("countries", "usa", "missing", 0, 1, 2),
        ("sectors", "2010", "unused", 1, 0, 0),
        ("sectors", "2540", "missing", 0, 2, 6),
        ("sectors", "3010", "repeated", 2, 0, 0),
    ]


def test_drift_compares_only_years_common_to_both_releases(spark):
    def make_company_years(text):
        return make_dataframe(
            spark,
            schemas.COMPANY_YEARS,
            "gvkey,year,xval,nmo,loc\n" + text.replace(" ", "\n"),
        )

    old = make_company_years(
        "A,2019,0,12,NA B,2019,0,12,USA C,2019,1,12,NA D,2019,2,12,NA A,2018,5,12,NA"
    )
    new = make_company_years(
        "A,2019,1e-6,12,NA B,2019,2e-6,12,NA C,2019,1,11,NA E,2019,3,12,NA A,2020,5,12,NA"
    )
    assert collect_sorted_tuples(
        drift.release_drift(old, new), "gvkey", "status", "drift", "relabelled"
    ) == [
        ("A", "same", 1e-6, False),
        ("B", "changed", 2e-6, True),
        ("C", "changed", 0, False),
        ("D", "dropped", -2, None),
        ("E", "added", 3, None),
    ]


def test_duplicate_key_audit_treats_null_and_nan_as_distinct(spark):
    rates = [
        (date(2019, 1, 2), "EUR", rate, None)
        for rate in (None, None, float("nan"), float("nan"))
    ]
    source = InMemorySource(
        spark,
        {"fx_rates": rates, "countries": [("DEU", "A"), ("DEU", "A"), ("deu", "A")]},
    )
    duplicates = tables.audit_duplicate_keys(source, strict=True)
    assert collect_sorted_tuples(duplicates) == [
        ("countries", "DEU", 2, 1),
        ("fx_rates", "EUR|2019-01-02", 4, 2),
    ]


def test_strict_audit_raises_on_duplicate_company_key(spark):
    with pytest.raises(DuplicateKeyError, match="na_companies.*000007"):
        tables.audit_duplicate_keys(
            InMemorySource(spark, {"na_companies": [{"gvkey": "000007"}] * 2}),
            strict=True,
        )


def test_north_american_master_takes_precedence_even_for_null_values(spark):
    def make_master(text):
        return make_dataframe(
            spark,
            schemas.COMPANY_MASTER,
            "gvkey,conm,gsubind,stko\n" + text.replace(" ", "\n"),
        )

    masters = make_master("1,A,1,0 3,C,NA,0 4,NA,4,0 5,E,5,0"), make_master(
        "2,B,2,0 3,C,NA,1 4,D,4,0 5,e,6,0"
    )
    assert collect_sorted_tuples(tables.reconcile_masters(*masters).drop("loc")) == [
        ("1", "na_only", "A", 1, None, None, None),
        ("2", "global_only", "B", 2, None, None, None),
        ("3", "same", "C", None, False, False, False),
        ("4", "differs", None, 4, True, False, False),
        ("5", "differs", "E", 5, True, True, False),
    ]


def test_release_rule_boundaries(spark):
    rows = [
        ("A", 2001, "😀" * 33, "USA", 10_000_000, 0, 0.1, 1, 1e9, 12),
        ("A", 2002, None, None, None, 0, 0.1, 1e9 + 1, 2, 12),
        ("A", 2003, "x" * 34, "USA\n", 9_999_999, 0, 0.1, 2.00001, 0, 12),
        ("A", 2005, None, "usa", 99_999_999, 0, 0.1, 7, 7, 12),
        ("A", 2006, None, None, None, 0, 0.1, 9, 9, 13),
        *(
            (gvkey, 2001, None, None, None, 0, ler, 1, 1, 1)
            for gvkey, ler in {"B": 0.0, "C": -0.0, "D": 0.0}.items()
        ),
    ]
    assert collect_sorted_tuples(
        release.find_rule_violations(make_dataframe(spark, schemas.COMPANY_YEARS, rows))
    ) == [
        *(
            ("A", 2003, rule, None)
            for rule in (
                "bad_cap",
                "bad_country",
                "bad_industry",
                "cap_break",
                "long_name",
            )
        ),
        ("A", 2005, "bad_country", None),
        ("A", 2006, "bad_months", None),
        *(
            (gvkey, 2001, "double_counted", other_gvkey)
            for gvkey, other_gvkey in ("BC", "CB", "DB")
        ),
    ]


def test_break_return_uses_issue_quoted_at_both_endpoints(spark):
    prices = {
        ("A", "01"): [1, 2, 3],
        ("B", "01"): [2, None, 10],
        ("C", "01"): [4],
        ("C", "02"): [1, 1],
    }
    source = make_usd_market(spark, prices | {("D", "01"): [1], ("D", "02"): [None, 1]})
    # Only A has returns, so the market gains 100% in December and 50% in January.
    assert collect_sorted_tuples(
        blind_spots.unmeasured_value(Build.from_source(source))
    ) == [
        ("B", 201811, 201901, "gap", 4, approx(2), approx(2 * 2 / 1.5)),
        ("C", 201811, 201812, "issue_change", 0, approx(1), approx(-4)),
        ("D", 201811, 201812, "issue_change", None, approx(1), None),
    ]


def test_feeds_are_reconciled_by_month(spark):
    global_prices = {
        ("A", "01"): [None, None, None, 7],
        ("A", "02"): [2, 5],
        ("B", "01"): [1],
    }
    source = make_usd_market(spark, {("A", "02"): [1, 2, None, 4]}, global_prices)
    assert collect_sorted_tuples(
        blind_spots.reconcile_feeds(Build.from_source(source).candidates).drop("gvkey")
    ) == [
        (201811, "02", "02", 1, 2, None, None, None, "na"),
        (201812, "02", "02", 2, 5, 1, 1.5, 0.5, "na"),
        (201902, "02", "01", 4, 7, None, None, None, "global"),
    ]
