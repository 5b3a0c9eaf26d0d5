"""Byte-level encoding and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_RE = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_RE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short status code, such as ``bad_chunking``."""


def record_id(*key_parts: object) -> str:
    """Build a deterministic record id from ``key_parts``, so that a retried task writes an identical record."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def encode_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Encode a block as one record, or as a first segment plus continuation records if it exceeds ``segment_bytes``."""
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ] or [b""]
    yield _encode_record(
        {**fields, "WARC-Segment-Number": 1 if len(segments) > 1 else None}, segments[0]
    )
    for segment_number, segment in enumerate(segments[1:], start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield _encode_record(continuation_fields, segment)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split(
            "\n"
        )
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning ``None`` if it is missing or invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


class _ChunkReader(io.RawIOBase):
    """Readable stream over an iterable of byte chunks that keeps one chunk in memory at a time."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def split_archive(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield the raw header, parsed fields and content block of each record in a plain or gzipped archive.

    Raises :class:`MalformedRecordError` on reaching corrupt or truncated data.
    """
    reader = io.BufferedReader(_ChunkReader(chunks))
    stream = gzip.open(reader) if reader.peek().startswith(_GZIP_MAGIC) else reader
    try:
        for version in filter(bytes.strip, stream):
            lines = []
            while (line := stream.readline()).strip(b"\r\n"):
                lines.append(line)
            fields = parse_header_fields(header := b"".join(lines))
            length = parse_int64(fields.get("content-length"))
            if (
                not version.startswith(b"WARC/")
                or length is None
                or not 0 <= length < 2**31
            ):
                raise MalformedRecordError("bad_archive")
            if len(block := stream.read(length)) < length:
                raise MalformedRecordError("bad_archive")
            yield header, fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad_archive") from error


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message body, decoding any chunked transfer encoding and dropping its extensions and trailers."""
    if not (separator := _BLANK_LINE_RE.search(message)):
        raise MalformedRecordError("bad_http")
    position, chunks = separator.end(), []
    if not _CHUNKED_ENCODING_RE.search(message, 0, position):
        return message[position:]
    while size_line := _CHUNK_SIZE_RE.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_line.end() : end])
        position = end + 2
    raise MalformedRecordError("bad_chunking")


def check_digest(payload: bytes, expected_digest: str | None) -> None:
    """Verify a payload against a SHA-1 or SHA-256 digest in hex or Base32. Other algorithms are not checked."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("sha1", "sha256"):
        digest = hashlib.new(algorithm, payload).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise MalformedRecordError("digest_mismatch")
