"""Tests for persisted tables, vendor revisions and release merges."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from firmvalue import Build, BuildConfig, Folder, schemas
from firmvalue.audits.drift import DRIFT_CAUSES, attribute_drift
from firmvalue.errors import IncompleteOutputError, ZeroSumError
from firmvalue.operators.revisions import build_version_history
from firmvalue.plans import publishing, refresh
from firmvalue.queries.refresh import replicate_earlier_build
from firmvalue.sources import filesystem
from firmvalue.sources.stored import UpsertTable, YearlyTable
from tests.compare import assert_same_rows
from tests.tables import (
    InMemorySource,
    run_reference_sql,
    make_dataframe,
    collect_sorted_tuples,
)

QUOTES = """
    gvkey,iid,datadate,prccm
    000001,01,2017-12-31,1
    000001,01,2018-12-31,nan
    000001,01,2018-12-31,2
    000001,01,2019-12-31,3
    000001,01,2019-12-31,3
"""
CHANGES = """
    rev_id,revised_at,op,gvkey,iid,datadate,prccm
    9,2025-04-01 10:00:00,U,000001,01,2018-12-31,20
    1,2025-04-02 10:00:00,D,000001,01,2018-12-31,NA
    2,2025-04-02 10:00:00,U,000001,01,2018-12-31,21
    2,2025-04-02 10:00:00,U,000001,01,2018-12-31,21
    3,2025-04-02 10:00:00,D,000001,01,2017-12-31,NA
    4,2025-04-02 10:00:00,D,000002,01,2016-12-31,NA
    5,2025-04-02 10:00:00,U,000002,01,2020-12-31,50
"""
EXPECTED_MERGED_ROWS = [
    (date(2018, 12, 31), 21),
    (date(2019, 12, 31), 3),
    (date(2019, 12, 31), 3),
    (date(2020, 12, 31), 50),
]


@pytest.fixture
def feed(spark):
    return make_dataframe(spark, schemas.MONTHLY_QUOTES, QUOTES), make_dataframe(
        spark, schemas.QUOTE_REVISIONS, CHANGES
    )


def test_merge_is_idempotent_and_skips_unaffected_partitions(feed, tmp_path):
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                refresh.merge_revisions(*feed, str(tmp_path)), "datadate", "prccm"
            )
            == EXPECTED_MERGED_ROWS
        )
    assert len(list(tmp_path.glob("revised_quotes/*/year=2019"))) == 1


def test_stale_revision_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    feed, tmp_path
):
    quotes_df, changes_df = feed
    refresh.merge_revisions(quotes_df, changes_df.filter("rev_id != 9"), str(tmp_path))
    stale_df = changes_df.filter("rev_id = 9")
    reinsert_df = stale_df.withColumns(
        {"rev_id": F.lit(10), "datadate": F.lit(date(2017, 12, 31))}
    )
    assert (
        collect_sorted_tuples(
            refresh.merge_revisions(
                quotes_df, stale_df.union(reinsert_df), str(tmp_path)
            ),
            "datadate",
            "prccm",
        )
        == EXPECTED_MERGED_ROWS
    )


@pytest.mark.parametrize(
    "step",
    ["touch", "make_folder"],
    ids=["while noting the changes", "while merging them"],
)
def test_interrupted_merge_is_atomic_and_retryable(feed, tmp_path, monkeypatch, step):
    quotes_df, changes_df = feed
    refresh.merge_revisions(quotes_df, changes_df.limit(0), str(tmp_path))

    def raise_connection_error(*_):
        raise ConnectionError("the storage went away before the commit")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, step, raise_connection_error)
        refresh.merge_revisions(quotes_df, changes_df, str(tmp_path))
    assert_same_rows(
        refresh.merge_revisions(quotes_df, changes_df.limit(0), str(tmp_path)),
        quotes_df,
    )
    assert (
        collect_sorted_tuples(
            refresh.merge_revisions(quotes_df, changes_df, str(tmp_path)),
            "datadate",
            "prccm",
        )
        == EXPECTED_MERGED_ROWS
    )


def test_version_history_has_contiguous_validity_intervals(feed):
    first_ts = datetime(2025, 4, 1, 10)
    second_ts = datetime(2025, 4, 2, 10)
    history_df = build_version_history(*feed).filter("year(datadate) = 2018")
    assert collect_sorted_tuples(
        history_df, "version", "rev_id", "valid_from", "valid_to", "withdrawn", "prccm"
    ) == [
        (0, None, None, first_ts, False, 2),
        (1, 9, first_ts, second_ts, False, 20),
        (2, 1, second_ts, second_ts, True, None),
        (3, 2, second_ts, None, False, 21),
    ]


def test_yearly_table_overwrites_only_given_partitions(spark, tmp_path):
    initial_df = make_dataframe(
        spark, "year int, xval double", [(2018, 1.0), (2019, 2.0)]
    )
    table = YearlyTable(spark, str(tmp_path), dict(initial_df.dtypes))
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.create_from(initial_df)
    table.replace_years(make_dataframe(spark, "year int, xval double", [(2019, 5.0)]))
    assert collect_sorted_tuples(table.read()) == [(2018, 1), (2019, 5)]


def test_partially_written_table_is_rejected_as_input(spark, tiny, tmp_path):
    tiny.table("published_years").write.partitionBy("year").parquet(
        str(tmp_path / "commit=1")
    )
    with pytest.raises(IncompleteOutputError):
        Folder(spark, tiny.path, locations={"published_years": str(tmp_path)}).table(
            "published_years"
        )


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path):
    schema = {"id": "int", "value": "int"}
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_after=2)
    expected = {}
    for batch in ({1: 1, 2: 2}, {1: None}, {3: 3}, {}, {2: 5}, {2: 5}):
        table.upsert(make_dataframe(spark, schema, batch.items()))
        expected |= batch
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
    assert min(table.commits()) > 1


def test_merge_release_overwrites_whole_years_and_enforces_zero_sum(spark, tmp_path):
    def make_company_years(text):
        return make_dataframe(
            spark, schemas.COMPANY_YEARS, "gvkey,year,xval\n" + text.replace(" ", "\n")
        )

    published_df = make_company_years(
        "000001,2019,7 000001,2020,1 000002,2020,-1 000001,2021,9"
    )
    rebuilt_df = make_company_years(
        "000001,2019,5 000001,2020,2 000003,2020,-2 000001,2022,0"
    )
    with pytest.raises(ZeroSumError, match="2019"):
        refresh.merge_release(published_df, rebuilt_df, str(tmp_path), from_year=2019)
    assert not any(tmp_path.iterdir())
    for _ in range(2):
        merged_df = refresh.merge_release(
            published_df, rebuilt_df, str(tmp_path), from_year=2020
        )
        assert collect_sorted_tuples(merged_df, "year", "gvkey", "xval", "origin") == [
            (2019, "000001", 7, "published"),
            (2020, "000001", 2, "rebuilt"),
            (2020, "000003", -2, "rebuilt"),
            (2021, "000001", 9, "published"),
            (2022, "000001", 0, "rebuilt"),
        ]


def test_refresh_matches_full_build_of_revised_feed(spark, sample, tmp_path):
    diff_df = refresh.rebuild_after_revisions(sample, str(tmp_path))
    after = run_reference_sql(
        "build_company_years",
        sample,
        monthly_quotes=run_reference_sql("apply_quote_revisions", sample),
    )
    assert_same_rows(publishing.published_table(spark, str(tmp_path)).read(), after)
    for column, expected in {
        "xval_before": run_reference_sql("build_company_years", sample),
        "xval_after": after,
    }.items():
        actual_df = diff_df.selectExpr("gvkey", "year", f"{column} AS xval").dropna()
        assert_same_rows(actual_df, expected.select(["gvkey", "year", "xval"]))
    revised_gvkeys = {
        row.gvkey for row in sample.table("quote_revisions").select("gvkey").collect()
    }
    assert all(
        row.revised == (row.gvkey in revised_gvkeys) for row in diff_df.collect()
    )
    assert not diff_df.filter(
        "NOT revised AND abs(xval_after - xval_before) > 1e-6"
    ).isEmpty()


def test_point_in_time_build_excludes_later_revisions(spark, sample):
    changes_df = sample.table("quote_revisions")
    as_of_changes = changes_df.filter(
        "revised_at <= TIMESTAMP_NTZ '2025-05-15'"
    ).toArrow()
    assert 0 < as_of_changes.num_rows < changes_df.count()
    as_of_quotes = run_reference_sql(
        "apply_quote_revisions", sample, quote_revisions=as_of_changes
    )
    expected = run_reference_sql(
        "build_company_years", sample, monthly_quotes=as_of_quotes
    )
    assert_same_rows(replicate_earlier_build(spark, sample.path), expected)


def test_drift_components_sum_to_total_drift(sample, sample_build):
    revised_build = Build.from_source(refresh.RevisedSource(sample))
    drift_df = attribute_drift(sample_build, revised_build)
    assert drift_df.filter(
        f"NOT abs({' + '.join(DRIFT_CAUSES)} - drift) < 1e-9"
    ).isEmpty()
    for column, build in {
        "xval_before": sample_build,
        "xval_after": revised_build,
    }.items():
        actual_df = drift_df.selectExpr("gvkey", "year", f"{column} AS xval").dropna()
        assert_same_rows(actual_df, build.company_years.select("gvkey", "year", "xval"))


def test_drift_is_attributed_to_correct_cause_for_each_revision_type(spark):
    dates = [date(2018, 10, 31), date(2018, 11, 30), date(2018, 12, 31)]

    def make_quote(gvkey, date_index, price, iid="02", shares=1e9):
        defaults = {
            "ajexm": 1.0,
            "trfm": 1.0,
            "curcdm": "USD",
            "primiss": "P",
            "tpci": "0",
        }
        return {
            "gvkey": gvkey,
            "iid": iid,
            "datadate": dates[date_index],
            "prccm": price,
            "cshom": shares,
            **defaults,
        }

    unrevised, repriced, issue_changed, newly_eligible = gvkeys = [
        "000001",
        "000002",
        "000003",
        "000004",
    ]
    changes = [
        make_quote(repriced, 2, 30.0),
        make_quote(issue_changed, 2, 9.0, iid="01"),
        make_quote(newly_eligible, 2, 18.0),
    ]
    source = InMemorySource(
        spark,
        {
            "monthly_quotes": [
                make_quote(
                    gvkey,
                    date_index,
                    10.0 + date_index * int(gvkey),
                    shares=1e6 if gvkey == newly_eligible else 1e9,
                )
                for gvkey in gvkeys
                for date_index in range(3)
            ],
            "quote_revisions": [
                {"rev_id": n, "revised_at": datetime(2025, 4, 1), "op": "U", **row}
                for n, row in enumerate(changes)
            ],
            "na_companies": [{"gvkey": gvkey} for gvkey in gvkeys],
            "fx_rates": [(day, "USD", 1.0, None) for day in dates],
        },
    )
    config = BuildConfig(years=(2018, 2018))
    drift_df = attribute_drift(
        Build.from_source(source, config),
        Build.from_source(refresh.RevisedSource(source), config),
    )
    causes_by_gvkey = {
        row.gvkey: {cause for cause in DRIFT_CAUSES if abs(row[cause]) > 1e-12}
        for row in drift_df.collect()
    }
    assert causes_by_gvkey == {
        unrevised: {"market_return", "discounting"},
        repriced: {"own_prices", "market_return", "discounting"},
        issue_changed: {"chosen_issue", "market_return", "discounting"},
        newly_eligible: {"size_screen"},
    }
    assert drift_df.agg(F.sum("drift")).first()[0] == pytest.approx(0, abs=1e-9)
