"""Tests for each CLI command, run in the shared test SparkSession."""

from __future__ import annotations

import json

import pytest

from firmvalue import Build, BuildConfig
from firmvalue.cli import main
from firmvalue.plans.publishing import published_table
from firmvalue.plans.staging import build_staged_datasets
from firmvalue.queries.build import build_from_manual_downloads
from tests.compare import assert_same_rows
from tests.tables import run_reference_sql, collect_sorted_tuples


@pytest.fixture
def run(spark, tiny, tmp_path):
    """Return a CLI runner that replaces DATA with the sample data path and OUT with the test's temp directory."""

    def run_command(line: str) -> int:
        return main(
            [
                arg.replace("DATA", tiny.path).replace("OUT", str(tmp_path))
                for arg in line.split()
            ],
            spark,
        )

    return run_command


def test_stage_build_and_board(spark, tiny, tmp_path, run, capsys):
    assert run("stage --source DATA --output OUT/staged --start 2009-12-01") == 0
    build_args = "--years 2010 2015 --base-year 2012 --size-floor 0.5 --excluded-countries --excluded-companies 004471"
    assert run(f"build --staged OUT/staged --output OUT {build_args}") == 0
    config = BuildConfig(
        (2010, 2015), 2012, 0.5, excluded_companies=("004471",), excluded_countries=()
    )
    assert_same_rows(
        published_table(spark, str(tmp_path)).read(),
        Build.from_source(tiny, config).company_years,
    )

    table_arg = "--table published_years=OUT/company_years"
    assert (
        run(
            f"board --source DATA {table_arg} --view Countries --max-rows 4 --period 2011 2014"
        )
        == 0
    )
    header, *rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert "Number of companies" in header and len(rows) == 4


def test_large_board_is_printed_and_written_without_truncation(
    spark, large, tmp_path, run, capsys
):
    assert run(f"board --source {large.path} --max-rows 2000") == 0
    printed = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert run(f"board --source {large.path} --max-rows 2000 --output OUT") == 0
    written_df = spark.read.csv(str(tmp_path / "board" / "current"), header=True)
    assert (
        printed[1:] == [str(i + 1) for i in range(written_df.count())]
        and len(printed) > 2000
    )


@pytest.mark.parametrize(
    ("option", "shown"),
    [("--relabel", False), ("--relabel 2540=Merged 4040=Merged", True)],
)
def test_board_accepts_custom_label_mapping(run, capsys, option, shown):
    assert run(f"board --source DATA --view Sectors --max-rows 100 {option}") == 0
    assert ("|Merged " in capsys.readouterr().out) == shown


def test_stage_without_writing(tmp_path, run, capsys):
    assert run("stage --source DATA --output OUT --datasets na --no-write") == 0
    assert "1998-12-31" in capsys.readouterr().out and not any(tmp_path.iterdir())


def test_build_from_download_folder(spark, tiny, tmp_path, run):
    (tmp_path / "downloads").mkdir()
    for row in tiny.table("download_lines").orderBy("line_no").collect():
        with (tmp_path / "downloads" / f"{row.file_id}.csv").open(
            "a", encoding="utf-8"
        ) as file:
            file.write(row.line + "\n")
    tiny.table("fx_rates").toArrow().to_pandas().to_csv(
        tmp_path / "rates.csv", index=False
    )
    assert (
        run(
            "build-downloads --downloads OUT/downloads --rates OUT/rates.csv --output OUT"
        )
        == 0
    )
    assert_same_rows(
        published_table(spark, str(tmp_path)).read(),
        build_from_manual_downloads(spark, tiny.path),
    )


def test_publish_accepts_any_file_name_and_column_order(
    spark, tiny, tmp_path, run, capsys
):
    tables = [
        *build_staged_datasets(tiny).values(),
        tiny.table("sectors"),
        tiny.table("countries"),
    ]
    for name, df in zip("abcde", tables):
        df.select(df.columns[::-1]).toArrow().to_pandas().to_csv(
            tmp_path / f"{name}.txt", index=False
        )
    input_args = "--files OUT/a.txt OUT/b.txt OUT/c.txt --sectors OUT/d.txt --countries OUT/e.txt"
    assert (
        run(f"publish {input_args} --output OUT") == 0
        and "n_entered" in capsys.readouterr().out
    )
    assert_same_rows(
        published_table(spark, str(tmp_path)).read(),
        run_reference_sql("build_company_years", tiny),
    )
    for table, count in {
        "sectors": tables[3].count(),
        "countries": tables[4].count(),
        "columns": 10,
    }.items():
        assert (
            spark.read.csv(str(tmp_path / table / "current"), header=True).count()
            == count
        )


def test_export_filters_by_year_and_country(spark, tmp_path, run):
    assert (
        run(
            "export --source DATA --output OUT --years 2005 2006 --loc USA --format parquet"
        )
        == 0
    )
    exported_df = published_table(spark, str(tmp_path)).read()
    assert set(collect_sorted_tuples(exported_df, "year", "loc")) == {
        (2005, "USA"),
        (2006, "USA"),
    }


def test_sweep_runs_named_scenarios_and_rejects_unknown_settings(spark, tmp_path, run):
    (tmp_path / "scenarios.json").write_text(
        json.dumps({"plain": {}, "short": {"years": [2017, 2018]}})
    )
    assert run("sweep --source DATA --output OUT --scenarios OUT/scenarios.json") == 0
    max_months_df = (
        spark.read.parquet(str(tmp_path / "sweep" / "current"))
        .groupBy("scenario")
        .max("nmo")
    )
    assert (
        dict(max_months_df.collect())["short"]
        == 24
        < dict(max_months_df.collect())["plain"]
    )

    (tmp_path / "scenarios.json").write_text(json.dumps({"typo": {"floor": 1}}))
    with pytest.raises(SystemExit):
        run("sweep --source DATA --output OUT --scenarios OUT/scenarios.json")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("revise", "revised_quotes"),
        ("rebuild", "movements"),
        ("sample --fraction 0.5 --seed 3", "sample"),
        ("query value_drawdowns", "value_drawdowns"),
    ],
)
def test_command_writes_output_table(tmp_path, run, line, table):
    assert run(f"{line} --source DATA --output OUT") == 0
    assert any((tmp_path / table).rglob("part-*"))


def test_run_extracts_requested_build_years(spark, tmp_path, run):
    assert run("run --source DATA --output OUT --years 2018 2025 --max-rows 4") == 0
    assert (
        spark.read.csv(str(tmp_path / "boards" / "current"), header=True).count()
        == 3 * 4
    )
    assert published_table(spark, str(tmp_path)).read().selectExpr(
        "min(year)", "max(year)"
    ).first() == (2018, 2025)


def test_merged_release_can_be_exported(spark, tiny, tmp_path, run):
    assert run("release --source DATA --output OUT --from-year 2020") == 0
    assert (
        run("export --source DATA --table published_years=OUT/release --output OUT")
        == 0
    )
    columns = ["gvkey", "year", "xval"]
    exported_df = published_table(spark, str(tmp_path)).read()
    assert_same_rows(
        exported_df.select(columns),
        run_reference_sql("merge_new_release", tiny).select(columns),
    )


def test_stream(spark, tiny, tmp_path, run):
    tiny.table("daily_quotes").write.parquet(str(tmp_path / "inbox"))
    assert run("stream month_ends --inbox OUT/inbox --source DATA --output OUT") == 0
    staged_df = spark.read.parquet(str(tmp_path / "month_ends" / "table"))
    assert_same_rows(staged_df, run_reference_sql("stream_stage_month_ends", tiny))


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("check --source DATA", "does not sum to zero"),
        ("board --source OUT", "does not exist"),
        ("board --source DATA --search (", "unclosed parenthesis"),
        ("build --staged OUT --output OUT", "absent or half-written"),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(run, capsys, line, message):
    assert run(line) == 1
    assert message in capsys.readouterr().err
