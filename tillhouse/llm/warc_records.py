"""Serialize and parse WARC 1.1 records (ISO 28500). Serialization is deterministic."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reserved URI characters, plus %. All others except letters, digits and -._~ are percent-encoded.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
GZIP_LEVEL = 3


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents don't match its headers or manifest."""


def build_page_record(page: dict, date: str) -> bytes:
    """Build a page's gzip member: a response record, or a revisit if ``response_id`` is set."""
    payload = page["payload"]
    payload_digest = _digest(page["payload"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page["page_id"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\n" + _encode_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    if page["response_id"] is None:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["response_id"], payload_digest),
        "WARC-Refers-To-Target-URI": _target_uri(
            page["response_url"], page["response_id"]
        ),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def build_warcinfo_record(file_stem: str, date: str) -> bytes:
    """Build the gzip member for the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_stem, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from an uncompressed stream, verifying its digest."""
    while first_line := stream.readline():
        if first_line != VERSION_LINE:
            raise CorruptArchiveError(f"a record begins with {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        is_terminated = stream.read(len(BLANK_LINE)) == BLANK_LINE
        if not is_terminated or _digest(block) != headers.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is cut off or altered"
            )
        yield headers, block


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    all_headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    record = VERSION_LINE + _encode_headers(all_headers) + block + BLANK_LINE
    return gzip.compress(record, GZIP_LEVEL, mtime=0)


def _encode_headers(headers: dict) -> bytes:
    return (
        "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
        + b"\r\n"
    )


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: int | str, content: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {content}').urn}>"


def _target_uri(url: str | None, page_id: int) -> str:
    return quote(url, URI_PUNCTUATION) if url else f"urn:page:{page_id}"
