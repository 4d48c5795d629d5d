"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL so it cannot inject a line break into a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_http_headers(payload: bytes) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _encode_headers("HTTP/1.1 200 OK", fields)


def encode(fields: dict, block: bytes) -> bytes:
    """Encode a gzipped record, adding the block's length and digest and omitting null fields."""
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return gzip.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE, 6, mtime=0
    )


def decode(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and verified block, holding only one record in memory."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/1."):
                raise CorruptArchiveError(f"A record starts with {version[:40]!r}")
            fields = _parse_header_fields(
                iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            )
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(4) != _BLANK_LINE
                or digest(block) != fields["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"Record {fields['WARC-Record-ID']} is damaged"
                )
            yield fields, block


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its header fields and body."""
    headers, _, body = block.partition(_BLANK_LINE)
    return _parse_header_fields(headers.split(b"\r\n")[1:]), body


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(lines) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}
