"""Write web pages to WARC archives and read them back, reassembling segments and resolving revisit records."""

from __future__ import annotations

import gzip
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmvalue.llm import warc_format
from firmvalue.llm.frames import (
    freeing_shuffles,
    pack_rows,
    row_key,
    store,
    unpack_rows,
)
from firmvalue.llm.lookup import SkewAwareLookup
from firmvalue.llm.warc_format import MalformedRecordError, record_id, parse_int64

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, refers_to_record string, "
    "payload binary, status string"
)
_SEGMENT_SCHEMA = (
    "origin string, number long, total_length long, head binary, block binary"
)
_BATCH_BYTES, _BATCH_ROWS = 2**22, 256
_BLANK_LINE = "\r\n\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing WARC archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: one page stores the payload and the rest become revisit
    records. Blocks longer than ``segment_bytes`` are split into continuation records, which bounds the size of a file
    of ``records_per_file`` records.
    """

    min_revisit_bytes: int = 100
    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    records_per_file: int = 2**13


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows and emit the results in Arrow batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        results, buffered_bytes = [], 0
        for result in func(row for batch in slices for row in batch.to_pylist()):
            results.append(result)
            buffered_bytes += sum(
                len(value) for value in result if isinstance(value, bytes | str)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_batches, schema)


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, passing its columns as keyword arguments, and flatten the results."""
    return _map_partitions(
        df, lambda rows: (result for row in rows for result in func(**row)), schema
    )


def _map_files(
    chunks: DataFrame,
    func: Callable[[str, Iterable[bytes]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each file's ``path`` and consecutive ``content`` chunks, and flatten the results."""

    def apply_per_file(rows: Iterator[dict]) -> Iterator[tuple]:
        for path, file_rows in groupby(rows, itemgetter("path")):
            yield from func(path, map(itemgetter("content"), file_rows))

    return _map_partitions(chunks, apply_per_file, schema)


def _encode_page_records(
    date: str,
    layout: ArchiveLayout,
    page: dict,
    holder: dict | None,
    url: str,
    digest: str,
    payload: bytes | None,
) -> Iterator[tuple[bytes]]:
    """Encode a page's records as gzip members, each without its trailing zero byte.

    A null ``payload`` produces a revisit record that refers to the ``holder`` page.
    """
    is_revisit = payload is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(*page.values(), digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else "about:blank"
        ),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": warc_format.REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record_id(*holder.values(), digest) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    block = warc_format.HTTP_HEAD + (
        b"" if is_revisit else warc_format.encode_chunked(payload, layout.chunk_bytes)
    )
    for record in warc_format.encode_segments(fields, block, layout.segment_bytes):
        member = gzip.compress(record, compresslevel=1, mtime=0)
        # A gzip member ends with the high byte of its uncompressed size. From 16 MB up that byte is nonzero, so append
        # an empty member to supply the trailing zero.
        yield ((member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1],)


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row to a new directory, each as a gzip member dated ``captured_at`` (default: now).

    Among pages sharing a payload of at least ``layout.min_revisit_bytes``, the one with the smallest id is written as a
    response and the rest as revisits. Null ids sort last, and ties are broken by a hash of the URL. Null or empty pages
    get an empty payload, long pages are segmented, and null or empty URLs are written as ``about:blank``. Duplicate
    rows produce duplicate records, an empty DataFrame produces an empty archive, and other columns are ignored.

    Spark's text writer is used because it handles task failures safely on any storage. The zero byte that ends each
    gzip member serves as the line separator. The files are therefore named ``part-*.txt`` but hold ``.warc.gz`` data.
    """
    payload = F.coalesce(html_col, F.lit("")).cast("binary")
    page_key = row_key(id_col, url_col)
    df = pages.select(
        page_key.alias("page"), F.col(url_col).alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    by_digest = df.where(F.length("payload") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    originals = SkewAwareLookup(
        by_digest.agg(F.min("page").alias("holder"), F.count("*").alias("uses")).where(
            "uses > 1"
        ),
        "digest",
    )
    deduplicated = originals.attach(df, "left").selectExpr(
        "page", "url", "digest", "holder", "IF(page > holder, NULL, payload) AS payload"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = _flat_map(
        deduplicated, partial(_encode_page_records, date, layout), "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    )
    with freeing_shuffles(pages.sparkSession):
        writer.text(path, compression="none", lineSep="\0")


def _build_record_row(
    fields: dict[str, str], payload: bytes | None, status: str
) -> tuple:
    identity = (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        parse_int64(fields.get("warc-page-id")),
    )
    metadata = (
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
    )
    return *identity, *metadata, payload, status


def _parse_record(fields: dict[str, str], block: bytes) -> tuple:
    """Parse a complete record into a row, extracting the payload and verifying its digest."""
    if fields.get("warc-type") == "revisit":
        return _build_record_row(fields, None, "ok")
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
        warc_format.check_digest(payload, fields.get("warc-payload-digest"))
    except MalformedRecordError as error:
        return _build_record_row(fields, None, str(error))
    return _build_record_row(fields, payload, "ok")


def _read_file_chunks(spark: SparkSession, path: str, stream_gzip: bool) -> DataFrame:
    """Read each file as ``path`` and ``content``, either in one row or as consecutive chunks in one partition."""
    files = spark.read.format("binaryFile").load(path)
    if not stream_gzip:
        return files.select("path", "content")
    # Spark decompresses gzip files as a stream and never splits them, so their lines arrive in order.
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    lines = spark.read.text(path, lineSep=_BLANK_LINE)
    chunk = F.concat(F.lit(_BLANK_LINE.encode()), F.col("value").cast("binary"))
    streamed = lines.where(is_gzip).select("_metadata.file_path", chunk)
    return files.where(~is_gzip).select("path", "content").union(streamed)


def _get_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _parse_unsegmented_records(path: str, content: Iterable[bytes]) -> Iterator[tuple]:
    try:
        for _, fields, block in warc_format.split_archive(content):
            if "warc-segment-number" not in fields:
                yield _parse_record(fields, block)
            elif not _get_origin_id(fields):
                yield _build_record_row(fields, None, "missing_segment")
    except MalformedRecordError as error:
        yield _build_record_row({"warc-target-uri": path}, None, str(error))


def _parse_segments(_path: str, content: Iterable[bytes]) -> Iterator[tuple]:
    # Corrupt archives are already reported by _parse_unsegmented_records.
    with suppress(MalformedRecordError):
        for header, fields, block in warc_format.split_archive(content):
            if "warc-segment-number" in fields and (origin := _get_origin_id(fields)):
                segment_number = parse_int64(fields["warc-segment-number"])
                total_length = parse_int64(fields.get("warc-segment-total-length"))
                yield origin, segment_number, total_length, (
                    header if segment_number == 1 else None
                ), block


def _reassemble_segments(
    origin: str, segments: list[dict], copies: int
) -> Iterator[tuple]:
    """Reassemble sorted, distinct segments into a record, emitted once per copy of segment 1 and at least once."""
    header = next((segment["head"] for segment in segments if segment["head"]), b"")
    fields = {"warc-record-id": origin} | warc_format.parse_header_fields(header)
    numbers = [segment["number"] for segment in segments]
    block = b"".join(segment["block"] for segment in segments)
    if len(set(numbers)) < len(numbers):
        record = _build_record_row(fields, None, "conflicting_segments")
    elif (
        numbers != list(range(1, len(numbers) + 1))
        or segments[-1]["total_length"] is None
    ):
        record = _build_record_row(fields, None, "missing_segment")
    elif segments[-1]["total_length"] != len(block):
        record = _build_record_row(fields, None, "length_mismatch")
    else:
        record = _parse_record(fields, block)
    return repeat(record, max(copies, 1))


def read_archives(
    spark: SparkSession, path: str, stream_gzip: bool = False
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a DataFrame with one row per record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record``, ``payload``
    and ``status``. A record's segments may be spread across files, out of order or duplicated. The files are read twice
    so that only segments need to be shuffled. Revisit records have a null payload until :func:`resolve_revisits`.

    Corrupt records never fail the job. They get a null payload and a status other than ``ok``: ``missing_segment``,
    ``conflicting_segments``, ``length_mismatch``, ``bad_http``, ``bad_chunking`` or ``digest_mismatch``. The unreadable
    remainder of a file is reported as one row with status ``bad_archive`` and the file path as its URL.

    By default a task loads a whole file into memory, which suits the output of :func:`write_archives`. For
    gigabyte-sized crawl files, set ``stream_gzip`` to read ``*.gz`` files a few records at a time. The result is the
    same, except that a corrupt gzip stream fails the job because Spark's reader cannot report it as a row.
    """
    chunks = _read_file_chunks(spark, path, stream_gzip)
    grouped_segments = (
        _map_files(chunks, _parse_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(number, total_length, head, block))) AS segments"
            ),
            F.expr("count_if(number = 1) AS copies"),
        )
    )
    unsegmented = _map_files(chunks, _parse_unsegmented_records, _RECORD_SCHEMA)
    return unsegmented.unionByName(
        _flat_map(grouped_segments, _reassemble_segments, _RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, payload_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``payload_columns`` from the referenced record, whose page id is added as ``refers_to``.

    The input is materialized once, so reduce the payload first if only derived values are needed. Revisits of a missing
    or corrupt record get nulls in these columns and the status ``unresolved_revisit``.
    """
    records = store(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    ref_counts = (
        records.where(is_revisit)
        .groupBy(F.col("refers_to_record").alias("key"))
        .agg(F.count("*").alias("uses"))
    )
    valid = records.where(~is_revisit & (F.col("status") == "ok"))
    originals = valid.select(
        F.col("record_id").alias("key"),
        F.struct("page_id", *payload_columns).alias("original"),
    )
    originals = SkewAwareLookup(
        ref_counts.join(originals.dropDuplicates(["key"]), "key", "left"), "key"
    )
    resolved = unpack_rows(
        originals.attach(
            pack_rows(records.where(is_revisit), F.col("refers_to_record")), "left"
        ),
        **{name: F.col("original")[name] for name in payload_columns},
        status=F.expr("IF(original IS NULL, 'unresolved_revisit', row.status)"),
        refers_to=F.col("original.page_id"),
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved)
    )
