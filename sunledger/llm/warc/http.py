"""Parse and decode the HTTP messages in WARC records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping

from sunledger.llm.warc.records import parse_headers

_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
# The zlib `wbits` values to try for each encoding. Servers send `deflate` both with and without a zlib wrapper.
_WINDOW_BITS = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}


def parse_http_head(head: bytes) -> tuple[int | None, str | None, dict[str, str]]:
    """Return the status code (None for a request), the lowercase media type without parameters, and all headers."""
    start_line, headers = parse_headers(head)
    status_match = _STATUS_LINE_PATTERN.match(start_line)
    media_type = re.split("[;,]", headers.get("content-type", ""))[0].strip().lower()
    return int(status_match[1]) if status_match else None, media_type or None, headers


def decode_body(
    body: bytes, headers: Mapping[str, str], max_bytes: int
) -> bytes | None:
    """Decode the transfer and content encodings (chunking and compression) of an HTTP body.

    Returns None if an encoding is unsupported, or if the body is corrupt, truncated or decompresses to more than
    `max_bytes`.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(re.findall(r"[^,\s]+", encodings.lower())):
        if body and encoding != "identity":
            body = (
                _decode_chunked(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
    return body


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + chunk_size
        chunks.append(body[chunk_header.end() : offset])
    return None


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes | None:
    for window_bits in _WINDOW_BITS.get(encoding, ()):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if decompressor.eof and len(decompressed) <= max_bytes:
            return decompressed
    return None
