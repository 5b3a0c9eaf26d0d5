"""Tests for CSV and Parquet I/O, staging, publishing and the restartable pipeline."""

from __future__ import annotations

import csv
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmvalue import DateRange, Folder, labelled_years, schemas
from firmvalue.errors import MissingColumnError, DuplicateKeyError, ZeroSumError
from firmvalue.operators import rollups
from firmvalue.plans import publishing, reports, staging
from firmvalue.plans.build import build_from_staged_files
from firmvalue.sources import files, filesystem, workspace
from tests.compare import assert_same_rows
from tests.tables import (
    InMemorySource,
    run_reference_sql,
    make_dataframe,
    collect_sorted_tuples,
)

EDGE_CASE_NAMES = [
    'A, "B" \\',
    "two\nlines\r\nthree\r",
    " NA",
    "",
    '"',
    '""',
    "#1 水",
    "\ufeffX",
    "x" * 30_000,
]


def modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.none() | st.text(), st.floats(allow_nan=False)), max_size=60)
)
@example([(name, 0.1 + 0.2) for name in EDGE_CASE_NAMES])
def test_csv_round_trip_preserves_text_and_float_precision(spark, values):
    def make_company_years(transform):
        rows = [
            {"gvkey": f"{n:06}", "year": n, "conm": transform(name), "xval": x}
            for n, (name, x) in enumerate(values)
        ]
        return make_dataframe(spark, schemas.COMPANY_YEARS, rows)

    def normalize_name(name):
        name = (name or "").strip(" \t")
        return None if name in ("", "NA") else name

    published_df = publishing.publish(
        make_company_years(lambda name: name), workspace.scratch_folder(spark)
    )
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        make_company_years(normalize_name)
    )


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "master.csv"
    lines = [
        "\ufeffloc,a b, stko ,gsubind,conm,gvkey",
        ' USA ,x, NA ,4.5e7, "A ""B"", C\\" ,001004',
        ",,3,,NA,000002",
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8")
    assert collect_sorted_tuples(
        files.read_table(spark, str(path), schemas.COMPANY_MASTER, files.CSV)
    ) == [
        ("000002", None, None, None, 3),
        ("001004", 'A "B", C\\', 45_000_000, "USA", None),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "sectors.csv").write_text("gics4d,label\n1010,Energy\n")
    with pytest.raises(MissingColumnError, match="sector$"):
        Folder(spark, str(tmp_path), files.CSV).table("sectors")


def test_reports_accept_custom_csv_file_and_column_names(spark, tmp_path):
    (tmp_path / "sectors.csv").write_text(
        '\ufeffgics4d,sector\n3020,"Food, Drink  & Tobacco"\n', encoding="utf-8"
    )
    (tmp_path / "countries.csv").write_text(
        '\ufeffloc,country\nKOR,"Korea, Republic of"\n', encoding="utf-8"
    )
    (tmp_path / "release.csv").write_text(
        "gvkey,year,conm,loc,gsubind,gain,ler,mcbeg,mcend,nmo\n001004,2019,A,KOR,30201010,1.5,0,1,2,12\n"
    )
    locations = {"published_years": str(tmp_path / "release.csv")}
    labelled_df = labelled_years(
        Folder(spark, str(tmp_path), files.CSV, locations, columns={"xval": "gain"})
    )
    assert collect_sorted_tuples(labelled_df, "gvkey", "xval", "sector", "country") == [
        ("001004", 1.5, "Food, Drink  & Tobacco", "Korea, Republic of")
    ]


def test_staged_csv_has_header_and_na_for_nulls(spark, tmp_path):
    source = InMemorySource(
        spark, {"fx_rates": [(date(2019, 1, 31), " EUR", float("nan"), "01")]}
    )
    staging.stage_sources(source, str(tmp_path), datasets=["fx"])
    written_lines = {
        line
        for part in tmp_path.glob("fx/current/*.csv")
        for line in part.read_text().splitlines()
    }
    assert written_lines == {"datadate,tocurd,exratd,exrattpd", "2019-01-31,EUR,NA,01"}


def test_only_north_american_extract_filters_on_shares_outstanding(spark):
    source = InMemorySource(
        spark,
        {
            "monthly_quotes": """
                gvkey,iid,datadate,cshom,primiss,tpci
                000001,01,1998-12-01,1,P,0
                000001,02,2019-01-31,0,P,0
                000001,03,2019-01-31,nan,P,0
                000001,04,2019-01-31,1,P ,0
                000009,05,2019-01-31,1,P,0
            """,
            "daily_quotes": """
                gvkey,iid,datadate,cshoc,monthend,tpci,qunit
                000001,06,2025-01-01,0,1,0,1
                000001,07,2025-01-02,1,1,0,1
                000001,08,2019-01-31,1,1,0,100
                000001,09,2019-01-31,1,NA,0,1
            """,
            "na_companies": [{"gvkey": "000001"}],
            "global_companies": [{"gvkey": "000001"}],
        },
    )
    staged = staging.build_staged_datasets(source)
    assert (
        collect_sorted_tuples(staged["na"], "iid"),
        collect_sorted_tuples(staged["global"], "iid"),
    ) == ([("01",)], [("06",)])


@pytest.mark.parametrize("fmt", files.FORMATS)
def test_staging_overwrites_on_rerun_and_supports_dry_run(tiny, tmp_path, fmt):
    one_year = DateRange(date(2010, 1, 1), date(2010, 12, 31))
    dry_run = staging.stage_sources(
        tiny, str(tmp_path), one_year, ["na"], fmt, write=False
    )
    assert not any(tmp_path.iterdir())
    staging.stage_sources(tiny, str(tmp_path), datasets=["na"], fmt=fmt)
    assert_same_rows(
        staging.stage_sources(tiny, str(tmp_path), one_year, ["na"], fmt)["na"],
        dry_run["na"],
    )


def test_duplicate_company_key_fails_extract_before_any_write(spark, tmp_path):
    source = InMemorySource(
        spark,
        {"global_companies": [{"gvkey": "000007", "conm": name} for name in "AB"]},
    )
    with pytest.raises(DuplicateKeyError, match="global_companies.*000007"):
        staging.stage_sources(source, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_build_accepts_single_files_with_compact_dates(spark, tiny, tmp_path):
    for dataset, df in staging.build_staged_datasets(tiny).items():
        formatted_df = (
            df
            if dataset == "fx"
            else df.withColumn("datadate", F.date_format("datadate", "yyyyMMdd"))
        )
        formatted_df.toArrow().to_pandas().to_csv(
            tmp_path / f"{dataset}.csv", index=False
        )
    result_df = build_from_staged_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df, run_reference_sql("build_company_years", tiny))


def test_build_writes_nothing_when_zero_sum_check_fails(
    spark, tiny, tmp_path, monkeypatch
):
    original_rollup = rollups.company_years
    monkeypatch.setattr(
        rollups, "company_years", lambda panel: original_rollup(panel.where("xval > 0"))
    )
    staging.stage_sources(tiny, str(tmp_path / "staged"))
    with pytest.raises(ZeroSumError):
        build_from_staged_files(spark, str(tmp_path / "staged"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_publish_recovers_from_crash_without_missing_or_duplicate_rows(
    spark, tiny, tmp_path, monkeypatch, moves_made
):
    years_df = tiny.table("published_years")
    table_dir = tmp_path / "company_years"
    moves = []
    move = filesystem.move
    snapshot = publishing.publish(
        years_df.where("year < 2010"), str(tmp_path)
    ).toArrow()

    def failing_move(*args):
        if len(moves) < moves_made:
            moves.append(move(*args))
        if len(moves) == moves_made:
            raise ConnectionError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "move", failing_move)
        publishing.publish(years_df.where("year = 2015"), str(tmp_path))
    assert_same_rows(publishing.published_table(spark, str(tmp_path)).read(), snapshot)

    publishing.publish(years_df, str(tmp_path))
    rows = [
        row
        for part in table_dir.glob("current/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert sorted(
        (row["gvkey"], int(row["year"])) for row in rows
    ) == collect_sorted_tuples(years_df, "gvkey", "year")
    assert spark.read.csv(
        str(table_dir), header=True, recursiveFileLookup=True
    ).count() == len(rows)


def test_pipeline_recomputes_when_input_changes(spark, tiny, tmp_path):
    def run_pipeline(output_dir):
        source = Folder(
            spark, tiny.path, locations={"monthly_quotes": str(tmp_path / "quotes")}
        )
        return reports.run_from_feeds(source, str(tmp_path / output_dir)).toArrow()

    quotes_df = tiny.table("monthly_quotes")
    quotes_df.where("year(datadate) < 2020").write.parquet(str(tmp_path / "quotes"))
    before = run_pipeline("run")
    quotes_df.where("year(datadate) >= 2020").write.parquet(
        str(tmp_path / "quotes"), mode="append"
    )
    after = run_pipeline("run")
    assert_same_rows(after, run_pipeline("fresh"))
    assert sorted(before["xval"].to_pylist()) != pytest.approx(
        sorted(after["xval"].to_pylist())
    )
