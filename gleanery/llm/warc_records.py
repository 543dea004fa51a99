"""Serialize and parse WARC 1.1 records (ISO 28500) that contain or reference an HTTP response."""

import base64
import hashlib
from typing import NamedTuple

from gleanery.llm.seekable import DamagedArchiveError

RESPONSE, REVISIT = "response", "revisit"

_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class WarcRecord(NamedTuple):
    """A response or revisit record. A revisit has no ``payload`` and carries the referenced payload's size and digest."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    captured_at: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to_url: str | None
    payload: bytes | None


RECORD_SCHEMA = """record_id string, record_type string, page_id long, url string, captured_at string,
    payload_bytes long, payload_digest string, refers_to_record string, refers_to_url string, payload binary"""


def base32(digest: bytes) -> str:
    """Encode a digest as Base32 for use in WARC headers."""
    return base64.b32encode(digest).decode()


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    _, *lines = content[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def write_record(record: WarcRecord) -> bytes:
    """Serialize a record to WARC bytes."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if record.record_type == REVISIT else None
        ),
        "WARC-Refers-To": record.refers_to_record and f"<{record.refers_to_record}>",
        "WARC-Refers-To-Target-URI": record.refers_to_url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header(_VERSION, warc_headers) + block + _BLANK_LINE


def read_record(content: bytes, start: int) -> tuple[WarcRecord, int]:
    """Return the record at ``start`` and the offset of the next one, validating the size and digest of any payload."""
    if not content.startswith(_VERSION.encode(), start):
        raise DamagedArchiveError(f"No record begins at offset {start} of its frame.")
    warc_headers, block_start = _parse_header(content, start)
    http_headers, payload_start = _parse_header(content, block_start)
    end = block_start + int(warc_headers["Content-Length"])
    record = WarcRecord(
        record_id=warc_headers["WARC-Record-ID"].strip("<>"),
        record_type=warc_headers["WARC-Type"],
        page_id=(
            int(warc_headers["WARC-Page-ID"])
            if "WARC-Page-ID" in warc_headers
            else None
        ),
        url=warc_headers["WARC-Target-URI"],
        captured_at=warc_headers["WARC-Date"],
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        refers_to_record=warc_headers.get("WARC-Refers-To", "").strip("<>") or None,
        refers_to_url=warc_headers.get("WARC-Refers-To-Target-URI"),
        payload=(
            content[payload_start:end]
            if warc_headers["WARC-Type"] == RESPONSE
            else None
        ),
    )
    expected = record.payload_bytes, record.payload_digest
    if record.payload is not None and expected != (
        len(record.payload),
        base32(hashlib.sha1(record.payload).digest()),
    ):
        raise DamagedArchiveError(
            f"The payload of {record.record_id} does not match its size and digest."
        )
    return record, end + len(_BLANK_LINE)
