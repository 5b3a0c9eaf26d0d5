"""Tests for WARC round trips and hand-built archives. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import duckdb

from firmvalue.llm import queries, warc
from firmvalue.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x\r\nhello\r\nA\r\n, archive!\r\n0\r\nA: b\r\n\r\n"


def make_warc_record(
    name: str, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        "Content-Type: application/http",
        *extra_headers,
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def three_segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    origin_header = f"WARC-Segment-Origin-ID: {name}"
    length_header = f"WARC-Segment-Total-Length: {total}"
    return [
        make_warc_record(name, CHUNKED_RESPONSE[:20], "WARC-Segment-Number: 1"),
        make_warc_record(
            f"{name}2",
            CHUNKED_RESPONSE[20:57],
            origin_header,
            "WARC-Segment-Number: 2",
            kind="continuation",
        ),
        make_warc_record(
            f"{name}3",
            CHUNKED_RESPONSE[57:],
            origin_header,
            "WARC-Segment-Number:\r\n 3",
            length_header,
            kind="continuation",
        ),
    ]


def round_trip(spark, rows, path, layout=ArchiveLayout()):
    write_archives(
        with_clashing_columns(table(spark, PAGES_SCHEMA, rows)),
        str(path / "out"),
        layout,
    )
    return (
        resolve_revisits(read_archives(spark, str(path / "out")))
        .orderBy("page_id", "record_type")
        .collect()
    )


def test_archived_pages_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample.path}/pages.parquet").create_view("pages")
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, sample.path), expected)


def test_round_trip_with_segments_across_files_and_skewed_payloads(
    spark, at_scale, tmp_path
):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"<p>{n % 3 and n} é\r\n\r\nWARC/1.1\r\n0\r\n" * 9,
        )
        for n in range(3, 93)
    ]
    actual = round_trip(
        spark,
        rows,
        tmp_path,
        ArchiveLayout(segment_bytes=37, chunk_bytes=16, records_per_file=25),
    )
    assert [(row.page_id, row.url, row.payload.decode()) for row in actual] == rows
    assert {
        (row.page_id, row.refers_to) for row in actual if row.record_type == "revisit"
    } == {(n, 3) for n in range(6, 93, 3)}


def test_round_trip_with_edge_case_pages(spark, tmp_path):
    long_page = "<p>水</p>" * 400_000
    below_threshold = "s" * 99
    at_threshold = "é" * 50
    pages = [
        (None, at_threshold),
        (1, None),
        (2, ""),
        (3, below_threshold),
        (4, below_threshold),
        (5, at_threshold),
        (6, long_page),
        (6, long_page),
    ]
    actual = round_trip(
        spark,
        [(n, "a b\r\nWARC-Type: x" if n else None, html) for n, html in pages],
        tmp_path,
    )
    assert [(row.page_id, row.payload.decode()) for row in actual] == [
        (n, html or "") for n, html in pages
    ]
    assert [(row.record_type, row.refers_to) for row in actual] == [("revisit", 5)] + [
        ("response", None)
    ] * 7
    assert {row.url for row in actual} == {"about:blank", "a%20b%0D%0AWARC-Type:%20x"}


def test_empty_input_yields_empty_archives(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []


def test_writes_gzipped_warc_files(spark, tmp_path):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://example.com/", "hi")])
    write_archives(
        pages, str(tmp_path / "out"), captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    )
    header, _, block = content.partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2020-01-02T00:00:00Z" in header
    )
    assert block.endswith(b"\r\n\r\n2\r\nhi\r\n0\r\n\r\n\r\n\r\n")
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4


def test_reassembles_external_archives_and_reports_corruption(spark, tmp_path):
    complete, gap, truncated, orphan, conflicting = map(
        three_segments, ["whole", "gap", "open", "orphan", "rival"]
    )
    digest = base64.b32encode(hashlib.sha1(b"hello, archive!").digest()).decode()
    other_records = [
        *(
            gap[0],
            gap[2],
            *truncated[:2],
            orphan[2],
            *conflicting,
            conflicting[1].replace(b"hel", b"HEL"),
        ),
        *three_segments("length", total=5),
        make_warc_record("chunks", CHUNKED_RESPONSE.replace(b"A\r\n,", b"B\r\n,")),
        make_warc_record("http", b"no blank line"),
        make_warc_record(
            "signed", CHUNKED_RESPONSE, f"WARC-Payload-Digest: sha1:{digest}"
        ),
        make_warc_record(
            "forged",
            CHUNKED_RESPONSE.replace(b"hello", b"HELLO"),
            f"WARC-Payload-Digest: sha1:{digest}",
        ),
        make_warc_record("again", b"", "WARC-Refers-To: whole", kind="revisit"),
        make_warc_record("lost", b"", "WARC-Refers-To: gap", kind="revisit"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([complete[2], complete[1], *other_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(complete[1] + complete[0]) + gzip.compress(complete[2])[:-30]
    )
    actual = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert {row.payload for row in actual if row.status == "ok"} == {b"hello, archive!"}
    assert len(actual) == 13 and {row.record_id: row.status for row in actual} == {
        **dict.fromkeys(["whole", "signed", "again"], "ok"),
        **dict.fromkeys(["gap", "open", "orphan"], "missing_segment"),
        "rival": "conflicting_segments",
        "length": "length_mismatch",
        "chunks": "bad_chunking",
        "http": "bad_http",
        "forged": "digest_mismatch",
        "lost": "unresolved_revisit",
        None: "bad_archive",
    }


def test_streaming_read_returns_same_rows_without_loading_whole_files(spark, tmp_path):
    payloads = [
        b"",
        b"\r\n",
        b"\r\n\r\n\r\n",
        b"\r\r\n\r\n\n",
        b"\r\n\r\nWARC/1.1\r\n",
        bytes(range(256)),
    ] * 50
    records = [
        make_warc_record(str(n), b"HTTP/1.1 200 OK\r\n\r\n" + payload)
        for n, payload in enumerate(payloads)
    ]
    first, second, third = three_segments("spread")
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*records[1:], first]))
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(third + records[0]))
    (tmp_path / "c.warc").write_bytes(second)
    streamed = read_archives(spark, str(tmp_path), stream_gzip=True).toArrow()
    assert_same_rows(streamed, read_archives(spark, str(tmp_path)))
    assert sorted(streamed["payload"].to_pylist()) == sorted(
        [*payloads, b"hello, archive!"]
    )
    assert (
        max(
            len(row.content)
            for row in warc._read_file_chunks(
                spark, str(tmp_path), stream_gzip=True
            ).collect()
        )
        < 300
    )


def test_segments_without_record_ids_are_not_merged(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            make_warc_record("", b"%d" % n, "WARC-Segment-Number: 2") for n in range(3)
        )
    )
    assert [row.status for row in read_archives(spark, str(tmp_path)).collect()] == [
        "missing_segment"
    ] * 3
