"""Serialize and deserialize individual WARC 1.1 records."""

import hashlib
import string
import uuid
import zlib
from base64 import b32encode
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from fleetwear.llm.zip_ranges import ArchiveError

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with a ``sha1:`` prefix, as used in web archives."""
    return "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()


def encode_page(
    page: Mapping[str, Any], date: str, compression_level: int
) -> tuple[bytes, dict[str, Any]]:
    """Return a page's WARC record as a gzip member, along with its WARC headers.

    If ``original`` is set, the result is a revisit record that refers to that page. It keeps the
    HTTP headers, including the payload length, but omits the payload.
    """
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(page["payload"])
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return (
        zlib.compress(
            _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE,
            compression_level,
            _GZIP_WINDOW,
        ),
        headers,
    )


def decode_record(raw_record: bytes) -> dict[str, Any]:
    """Parse an uncompressed or gzipped record into ``headers`` (with lowercase names), payload, length and digest.

    Revisit records have no payload, so their length and digest come from the headers. For other
    records, a declared Base32 SHA-1 digest is verified against the payload.
    """
    try:
        content = (
            zlib.decompress(raw_record, _GZIP_WINDOW)
            if raw_record.startswith(_GZIP_MAGIC)
            else raw_record
        )
    except zlib.error as error:
        raise ArchiveError(f"A record cannot be decompressed: {error}") from error
    headers, body = _parse_headers(content)
    if not content.startswith(b"WARC/") or not 0 <= (
        length := int(headers.get("content-length", -1))
    ) <= len(body):
        raise ArchiveError(
            "The index points to something that is no whole WARC record."
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:length]) if is_http else ({}, body[:length])
    )
    declared_digest = headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit":
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        return {
            "headers": headers,
            "payload": None,
            "payload_bytes": size,
            "payload_digest": declared_digest,
        }
    digest = payload_digest(payload)
    if (
        declared_digest
        and declared_digest.startswith("sha1:")
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        raise ArchiveError(
            f"The payload of {headers.get('warc-record-id')} does not match its digest."
        )
    return {
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _target_uri(page: Mapping[str, Any]) -> str:
    return (
        quote(page["url"], safe=string.punctuation)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _record_id(page: Mapping[str, Any], digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body
