"""Serialize and parse WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from tillhouse.llm.zip_directory import CorruptArchiveError

DEFAULT_URL = "about:blank"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 1
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")
_LONG_PATTERN = re.compile(r"-?[0-9]{1,19}")


class Capture(NamedTuple):
    """A page to archive. If ``refers_to`` is set, it is a revisit and its payload is not stored."""

    record_id: str
    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: str | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. For an HTTP message, the payload is the raw, undecoded body."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload: bytes


def serialize_record(capture: Capture, date: str) -> bytes:
    """Serialize a response or revisit record, gzipped individually to allow random access."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(capture.payload)
    )
    digest = base64.b32encode(hashlib.sha1(capture.payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if capture.refers_to else "response",
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: capture.page_id,
    }
    if capture.refers_to:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{capture.refers_to}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(capture.refers_to_url)
        fields["WARC-Refers-To-Date"] = date
    else:
        block += capture.payload
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_record(stored: bytes) -> Record:
    """Parse a single gzipped or uncompressed WARC record."""
    try:
        data = (
            zlib.decompress(stored, _GZIP_WBITS)
            if stored.startswith(_GZIP_MAGIC)
            else stored
        )
    except zlib.error as error:
        raise CorruptArchiveError(
            f"a record cannot be decompressed: {error}"
        ) from error
    fields, body = _split_header(data)
    length = fields.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise CorruptArchiveError("a record is malformed or cut short")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get(PAGE_ID_FIELD.lower(), "")
    return Record(
        _get_uri_field(fields, "warc-record-id"),
        fields.get("warc-type"),
        int(page_id) if _LONG_PATTERN.fullmatch(page_id) else None,
        _get_uri_field(fields, "warc-target-uri"),
        _get_uri_field(fields, "warc-refers-to"),
        _split_header(block)[1] if is_http else block,
    )


def serialize_index_line(
    capture: Capture, date: str, filename: str, offset: int, length: int
) -> bytes:
    """Serialize a CDXJ line that sorts by SURT key (URL with reversed host labels), then time."""
    url = _encode_target_uri(capture.url)
    key = url.lower()
    if parts := _HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if capture.refers_to else "text/html",
        "status": "200",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n".encode()


def read_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line. Return None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!meta "):
        return None
    try:
        return json.loads(line.split(b" ", 2)[2])
    except (IndexError, ValueError) as error:
        raise CorruptArchiveError(
            f"an index line is malformed: {line[:80]!r}"
        ) from error


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url or DEFAULT_URL)


def _get_uri_field(fields: Mapping[str, str], name: str) -> str | None:
    return fields[name].strip("<>") if name in fields else None


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the body. Skips the start line."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}, b"".join(
        body
    )
