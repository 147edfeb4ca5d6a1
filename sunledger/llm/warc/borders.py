"""Find record boundaries in a gzipped WARC file without reading it from the start.

A gzip member that starts with a WARC version line may be a false positive: a crawl may have downloaded another
archive, and deflate stores such incompressible bytes verbatim. However, a stored block holds at most 65,535 bytes,
so a chain of consecutive members that is longer than that, or that reaches EOF, cannot be inside a payload.
"""

from __future__ import annotations

import zlib

import pyarrow as pa

from sunledger.llm.warc.records import GZIP_MAGIC

_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 14
_SCAN_BYTES = 1 << 18


def align_to_record_boundaries(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, int]:
    """Advance both ends of a byte range to record boundaries, so adjacent ranges cover each record exactly once.

    A file that is uncompressed, or gzipped as a whole, is not splittable and is assigned to the range starting at 0.
    """
    aligned_start = find_next_boundary(file, start, end) if start else 0
    return (
        (aligned_start, find_next_boundary(file, end, file.size()))
        if aligned_start < end
        else (end, end)
    )


def find_next_boundary(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first verified record boundary in `[start, end)`, or `end` if there is none."""
    if file.read_at(len(GZIP_MAGIC), 0) != GZIP_MAGIC:
        return end
    while (candidate := _find_next_gzip_magic(file, start, end)) < end:
        chain_end = _find_member_chain_end(file, candidate)
        if chain_end == file.size() or chain_end - candidate > _MAX_STORED_BLOCK_BYTES:
            return candidate
        start = chain_end + 1
    return end


def _find_next_gzip_magic(file: pa.NativeFile, start: int, end: int) -> int:
    for offset in range(start, end, _SCAN_BYTES):
        if (
            match_idx := file.read_at(_SCAN_BYTES + len(GZIP_MAGIC) - 1, offset).find(
                GZIP_MAGIC
            )
        ) >= 0:
            return offset + match_idx
    return end


def _find_member_chain_end(file: pa.NativeFile, start: int) -> int:
    """Return the end offset of the chain of valid gzip members at `start`, the first of which must begin a record.

    Stops as soon as the chain is long enough to verify the boundary.
    """
    chain_end, expected_prefix = start, b"WARC/"
    while chain_end - start <= _MAX_STORED_BLOCK_BYTES and (
        member_end := _find_member_end(file, chain_end, expected_prefix)
    ):
        chain_end, expected_prefix = member_end, b""
    return chain_end


def _find_member_end(
    file: pa.NativeFile, start: int, expected_prefix: bytes
) -> int | None:
    """Return the end offset of the gzip member at `start`, or None if it lacks the prefix or a valid checksum."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    offset = start
    while not decompressor.eof:
        compressed = file.read_at(_READ_BYTES, offset)
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or (
            offset == start and not decompressed.startswith(expected_prefix)
        ):
            return None
        offset += len(compressed)
    return offset - len(decompressor.unused_data)
