"""Tests for parsing manually downloaded quote files, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import math
from contextlib import suppress
from datetime import date

import pytest

from firmvalue import schemas
from firmvalue.queries import build, sql
from firmvalue.sources.downloads import (
    QUOTE_COLUMNS,
    parse_download_lines,
    read_download_folder,
)
from tests.compare import assert_same_rows
from tests.tables import create_duckdb_views, make_dataframe, collect_sorted_tuples

RESULT_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "feed": "string",
    "status": "string",
    **QUOTE_COLUMNS,
}
FEEDS_BY_NAME = {feed.name: feed for feed in schemas.FEEDS}


def parse_value(text, dtype):
    text = (text or "").strip(" \t")
    if text in ("", "NA"):
        return None
    if dtype == "string":
        return text
    with suppress(ValueError):
        if dtype == "date":
            return date.fromisoformat(text)
        number = float(text)
        if math.isfinite(number) and (dtype == "double" or number.is_integer()):
            return number if dtype == "double" else int(number)
    return None


def parse_line(row, header):
    fields = next(csv.reader([row.line]))
    if len(fields) != len(header):
        return {"status": "bad_fields"}
    record = dict(zip(header, fields))
    column_map = FEEDS_BY_NAME[row.feed].column_for
    quote = {
        name: parse_value(record.get(column_map.get(name, name)), dtype)
        for name, dtype in QUOTE_COLUMNS.items()
    }
    if not (quote["gvkey"] and quote["iid"]):
        return {"status": "bad_key"}
    return {"status": "ok", **quote} if quote["datadate"] else {"status": "bad_date"}


@pytest.fixture(scope="module")
def lines(sample):
    return sample.table("download_lines").orderBy("file_id", "line_no").collect()


@pytest.fixture(scope="module")
def read_in_python(spark, lines):
    headers = {
        row.file_id: row.line.lstrip("\ufeff").split(",")
        for row in lines
        if row.line_no == 1
    }
    data = [row for row in lines if row.line_no > 1 and row.line.strip()]
    return make_dataframe(
        spark,
        RESULT_COLUMNS,
        [row.asDict() | parse_line(row, headers[row.file_id]) for row in data],
    )


def test_parsed_lines_match_python_csv_reader(sample, read_in_python):
    assert_same_rows(
        parse_download_lines(sample.table("download_lines")),
        read_in_python,
        tolerance=0,
    )


def test_read_download_folder_preserves_lines_across_file_splits(
    spark, lines, tmp_path, configure
):
    for row in lines:
        with (tmp_path / f"quotes {row.file_id:03}.csv").open(
            "a", encoding="utf-8", newline=""
        ) as file:
            file.write(row.line + "\r\n")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    actual = collect_sorted_tuples(
        read_download_folder(spark, str(tmp_path)), *schemas.DOWNLOAD_LINES
    )
    assert actual == [
        (row.file_id, row.line_no, row.feed, row.line.lstrip("\ufeff")) for row in lines
    ]


def test_parser_handles_malformed_lines(spark):
    # These lines are deliberately malformed.
    raw_lines = [
        '\ufeff"conm", iid ,gvkey,datadate,gsubind,prccd',
        ' " A, ""B"" \\" ,01,000001,20190131,4.5e7,9',
        '5" DISK,01,000001,2019-01-31,4.5,9',
        '"",01,000001,2019-01-31,1e30,',
        '"never closed,01,000001,2019-01-31,1,9',
        'A,01,000001,2019-01-31,1,"9',
        "A,01,000001,2019-01-31,1,9,",
        " \t",
        "A,NA,000001,bad,1,9",
        "A,01,000001,2019-02-30,1,9",
    ]
    rows = [(1, line_no, "na", text) for line_no, text in enumerate(raw_lines, 1)] + [
        (2, 2, "na", "no header")
    ]
    parsed_df = parse_download_lines(
        make_dataframe(spark, schemas.DOWNLOAD_LINES, rows)
    )
    assert collect_sorted_tuples(
        parsed_df, "file_id", "line_no", "status", "conm", "gsubind", "prcc"
    ) == [
        (1, 2, "ok", 'A, "B" \\', 45_000_000, None),
        (1, 3, "ok", '5" DISK', None, None),
        (1, 4, "ok", None, None, None),
        (1, 5, "bad_fields", None, None, None),
        (1, 6, "bad_fields", None, None, None),
        (1, 7, "bad_fields", None, None, None),
        (1, 9, "bad_key", None, None, None),
        (1, 10, "bad_date", None, None, None),
        (2, 2, "bad_fields", None, None, None),
    ]


def test_build_from_downloads_matches_main_build_sql(spark, sample, read_in_python):
    conn = create_duckdb_views(sample)
    conn.register("staged_quotes", read_in_python.filter("status = 'ok'").toArrow())
    expected = conn.sql(
        sql.build_statement("build_company_years", given=["staged_quotes"])
    ).to_arrow_table()
    assert_same_rows(build.build_from_manual_downloads(spark, sample.path), expected)
