"""Serialize and parse individual records in the Web ARChive (WARC) 1.1 format (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Record fields that map directly to a WARC header. `Page-ID` is an extension field.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1


def format_record(record: dict) -> bytes:
    """Serialize a record to WARC bytes, escaping control characters in its WARC headers."""
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    headers = {name: record[field] for field, name in _HEADERS.items()}
    if record["record_type"] == REVISIT:
        headers["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        headers["WARC-Payload-Digest"] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    headers["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    if record["http_headers"]:
        headers["Content-Type"] = "application/http;msgtype=response"
    headers["Content-Length"] = len(block)
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped_lines = (
        _CONTROL.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def parse_records(archive: bytes | memoryview) -> Iterator[dict]:
    """Yield responses and revisits from a plain or gzipped archive. Raise ValueError if corrupt."""
    stream: BinaryIO = io.BytesIO(archive)
    if bytes(archive[:2]) == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                headers, block = _read_record(stream)
                if headers.get("warc-type") in (RESPONSE, REVISIT):
                    yield _parse_record_fields(headers, block)
            elif line.strip():
                raise ValueError(f"Expected a WARC record, but found {line[:40]!r}")
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"Broken gzip data: {error}") from error


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(digest_header: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest header to hex. Return None for other algorithms."""
    algorithm, _, value = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip(" \t")
    length = int(headers.get("content-length", -1))
    block = stream.read(max(length, 0))
    expected_digest = _parse_sha1_digest(headers.get("warc-block-digest", ""))
    if len(block) != length or (
        expected_digest and expected_digest != hashlib.sha1(block).hexdigest()
    ):
        raise ValueError(
            f"Record {headers.get('warc-record-id')} is cut off or altered"
        )
    return headers, block


def _parse_record_fields(headers: dict[str, str], block: bytes) -> dict:
    record = {field: headers.get(name.lower()) for field, name in _HEADERS.items()}
    blank_line = block.startswith(b"HTTP/") and _BLANK_LINE.search(block)
    body_offset = blank_line.end() if blank_line else 0
    if record["record_type"] == RESPONSE:
        payload = block[body_offset:]
        payload_digest = hashlib.sha1(payload).hexdigest()
    else:
        payload = None
        payload_digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    return record | {
        "page_id": int(record["page_id"]) if record["page_id"] else None,
        "http_headers": block[:body_offset],
        "payload": payload,
        "payload_digest": payload_digest,
    }
