"""Executor-side serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

# Maps record fields to WARC header names. ``WARC-Page-ID`` is a custom extension.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_CHUNK_BYTES = 2**20
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_UNSAFE_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def serialize_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to it. Recomputes the length and block digest."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    headers = {
        header: _escape_header_value(record[field])
        for field, header in HEADERS.items()
        if record[field] is not None
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Block-Digest"] = (
        "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    )
    headers["Content-Type"] = (
        "application/http;msgtype=response"
        if record["http_head"]
        else "application/octet-stream"
    )
    headers["Content-Length"] = len(block)
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=1,
        mtime=0,
    )


def parse_records(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of an open archive, plain or gzipped. Raises if the archive is corrupt."""
    stream = io.BufferedReader(archive, _READ_CHUNK_BYTES)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _read_headers(stream)
        content_length = int(headers.get("content-length", -1))
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError("a WARC record is cut off")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _parse_record(headers, block)


def _escape_header_value(value: object) -> str:
    """Percent-encode spaces and control characters to prevent header injection through a URL."""
    return _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    record = {field: headers.get(header.lower()) for field, header in HEADERS.items()}
    http_header_length = 0
    if block.startswith(b"HTTP/") and headers.get("content-type", "").startswith(
        "application/http"
    ):
        match = _HEADER_END_PATTERN.search(block)
        http_header_length = match.end() if match else len(block)
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_head": block[:http_header_length],
        "payload": (
            block[http_header_length:] if record["record_type"] == "response" else None
        ),
    }
