"""Read and write individual WARC records, uncompressed or gzipped.

Each record is written as a separate gzip member whose header stores the member's length in the conventional `sl`
(skip length) field. This lets a reader seek past an unwanted record without decompressing its block.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
# A gzip header with only the `sl` extra field. The field's two lengths follow: compressed, then uncompressed.
_MEMBER_START = GZIP_MAGIC + b"\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_HEADER_SIZE = len(_MEMBER_START) + 8
_HEADER_NAME = re.compile(r"[0-9A-Za-z!#$%&'*+.^_`|~-]+")
_CONTROL_CHARS = re.compile(r"[\x00-\x1F\x7F]")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_BYTES = 16 << 20
# Chunk sizes for reading from the file and for decoding while scanning for the end of the headers.
_READ_CHUNK_BYTES = 1 << 14
_HEADER_CHUNK_BYTES = 768


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def encode_headers(start_line: str, fields: Mapping[str, str]) -> bytes:
    """Serialize WARC or HTTP headers, percent-encoding control characters in values to prevent header injection."""
    if invalid_names := [name for name in fields if not _HEADER_NAME.fullmatch(name)]:
        raise ValueError(f"Not a valid header name: {invalid_names[0]!r}")
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), value)}"
        for name, value in fields.items()
    ]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def encode_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a WARC 1.1 record, adding its `Content-Length` header."""
    record = (
        encode_headers("WARC/1.1", {**headers, "Content-Length": str(len(block))})
        + block
        + b"\r\n\r\n"
    )
    if gzip_level is None:
        return record
    body = zlib.compress(record, gzip_level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _MEMBER_START
        + struct.pack("<II", _MEMBER_HEADER_SIZE + len(body), len(record))
        + body
    )


def parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    """Parse WARC or HTTP headers into the start line and fields keyed by lowercase name, joining repeated fields."""
    start_line, *lines = header_bytes.decode(errors="replace").split("\n")
    fields, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line.rstrip("\r"), fields


class ArchiveReader:
    """Iterates over the headers of the records in a byte range, decoding their blocks lazily.

    `member_start` is the file offset of the current gzip member.
    """

    def __init__(self, file: BinaryIO, start: int, end: int) -> None:
        self._file = file
        self._end = end
        self.member_start = start
        file.seek(start)
        self._raw = self._read(_READ_CHUNK_BYTES)
        self._gzipped = self._raw.startswith(GZIP_MAGIC)
        self._inflater = None
        # Read-ahead buffer of decoded bytes, and the number of bytes in the current block not yet read or skipped.
        self._ahead, self._unread = bytearray(), 0
        # End offset and remaining uncompressed size of the current gzip member, if its header provides them.
        self._member: tuple[int, int] | None = None

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (header_bytes := self._next_head()) is not None:
            version, headers = parse_headers(header_bytes)
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise MalformedArchiveError("a record lacks its version or length")
            self._unread = int(headers["content-length"])
            yield headers
            self._skip(self._unread)

    def block_head(self) -> bytes:
        """Read the current record's block up to the first blank line, or the whole block if there is none."""
        while not (delimiter := _HEADER_END.search(self._ahead, 0, self._unread)):
            if len(self._ahead) >= self._unread:
                return self.block()
            self._ahead += self._decode_or_fail(
                min(
                    max(_HEADER_CHUNK_BYTES, len(self._ahead)),
                    self._unread - len(self._ahead),
                )
            )
        header_bytes, self._ahead = (
            bytes(self._ahead[: delimiter.start()]),
            self._ahead[delimiter.end() :],
        )
        self._unread -= delimiter.end()
        return header_bytes

    def block(self) -> bytes:
        """Read the rest of the current record's block."""
        while len(self._ahead) < self._unread:
            self._ahead += self._decode_or_fail(self._unread - len(self._ahead))
        block = bytes(self._ahead[: self._unread])
        del self._ahead[: self._unread]
        self._unread = 0
        return block

    def _next_head(self) -> bytes | None:
        while True:
            self._ahead = self._ahead.lstrip(b"\r\n")
            if delimiter := _HEADER_END.search(self._ahead):
                header_bytes, self._ahead = (
                    bytes(self._ahead[: delimiter.start()]),
                    self._ahead[delimiter.end() :],
                )
                return header_bytes
            chunk = self._decode(max(_HEADER_CHUNK_BYTES, len(self._ahead)))
            if not chunk and not self._ahead:
                return None
            if not chunk or len(self._ahead) > _MAX_HEADER_BYTES:
                raise MalformedArchiveError("the headers of a record do not end")
            self._ahead += chunk

    def _skip(self, num_bytes: int) -> None:
        remaining = num_bytes - len(self._ahead)
        del self._ahead[:num_bytes]
        if remaining <= 0:
            return
        if not self._gzipped:
            self._seek(self._position() + remaining)
        elif self._member and self._member[1] == remaining + len(b"\r\n\r\n"):
            self._seek(self._member[0])
            self._inflater = None
        else:
            while remaining:
                remaining -= len(self._decode_or_fail(min(remaining, 1 << 20)))

    def _decode_or_fail(self, max_bytes: int) -> bytes:
        if not (decoded := self._decode(max_bytes)):
            raise MalformedArchiveError("a record is cut off")
        return decoded

    def _decode(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` uncompressed bytes. The result is empty only at the end of the input."""
        if not self._gzipped:
            decoded, self._raw = self._raw[:max_bytes], self._raw[max_bytes:]
            return decoded or self._read(max_bytes)
        while True:
            if (
                self._inflater is None or self._inflater.eof
            ) and not self._open_member():
                return b""
            compressed = self._raw or self._read(_READ_CHUNK_BYTES)
            try:
                decoded = self._inflater.decompress(compressed, min(max_bytes, 1 << 30))
            except zlib.error as error:
                raise MalformedArchiveError(f"broken gzip data ({error})") from error
            self._raw = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if decoded:
                self._member = self._member and (
                    self._member[0],
                    self._member[1] - len(decoded),
                )
                return decoded
            if not compressed:
                raise MalformedArchiveError("a gzip member is cut off")

    def _open_member(self) -> bool:
        if len(self._raw) < _MEMBER_HEADER_SIZE:
            self._raw += self._read(_READ_CHUNK_BYTES)
        raw, self._member, self.member_start = self._raw, None, self._position()
        if (
            len(raw) >= _MEMBER_HEADER_SIZE
            and raw[3] & 4
            and raw[12:16] == _MEMBER_START[12:]
        ):
            compressed_size, uncompressed_size = struct.unpack_from(
                "<II", raw, len(_MEMBER_START)
            )
            self._member = (
                (self.member_start + compressed_size, uncompressed_size)
                if compressed_size > _MEMBER_HEADER_SIZE
                else None
            )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if raw else None
        return bool(raw)

    def _read(self, num_bytes: int) -> bytes:
        return self._file.read(min(num_bytes, self._end - self._file.tell()))

    def _position(self) -> int:
        return self._file.tell() - len(self._raw)

    def _seek(self, position: int) -> None:
        if position > self._end:
            raise MalformedArchiveError("a record is cut off")
        if self._position() <= position <= self._file.tell():
            self._raw = self._raw[position - self._position() :]
        else:
            self._file.seek(position)
            self._raw = b""
