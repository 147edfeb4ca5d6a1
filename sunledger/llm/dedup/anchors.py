"""Shard a corpus so that identical byte windows are routed to the same shard.

A window's anchor is its minimizer, the minimum hash of its shorter substrings. Identical windows have the same
anchor, and adjacent windows usually do too. A window whose anchor occurs in no other document cannot be a
duplicate. Every other window is routed by its anchor's owner, the first tile of text that contains the anchor. All
anchors of a duplicated passage have the same owner, so it is shuffled as one excerpt instead of overlapping windows.

Documents are processed in blocks, and anchor counts are pre-aggregated per block before the shuffle. Hot anchors
are salted to keep shard sizes bounded. Hash collisions only cause extra text to be shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    pack_column,
    expand_ranges,
    run_offsets,
    splitmix64,
    unpack_column,
)

# Maximum number of windows in a tile, and therefore in an excerpt.
_WINDOWS_PER_TILE = 4096
# Number of windows hashed per batch, chosen so that the hashes fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
# Each bucket holds about as many anchors as this many blocks.
_BLOCKS_PER_BUCKET = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """A group of documents in deterministic order, so that byte offsets are stable across passes."""

    docs: pa.Table
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> Block:
        """Build a block by sorting `(doc_id, content)` rows."""
        docs = docs.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        return cls(docs.drop_columns("content"), *unpack_column(docs["content"]))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a tile that have the same anchor."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    tile: np.ndarray
    doc: np.ndarray


@dataclass(frozen=True)
class WindowRouter:
    """Routes the `window`-byte windows of `blocks` blocks, with about `lane_copies` copies of an anchor per salt."""

    window: int
    blocks: int
    lane_copies: int

    def excerpts(self, grouped_docs: GroupedData) -> DataFrame:
        """Return the excerpts that may contain duplicates, given `(block, doc_id, content)` grouped by block.

        An excerpt's `content` begins at offset `start` in its `block`. Identical windows have the same `route`
        unless their excerpts are salted, which the `split` column flags. Null IDs become the maximum int64 value.
        """

        def count_anchors(docs: pa.Table) -> pa.Table:
            return self._report(docs)

        def extract_excerpts(docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
            return self._cut(docs, shared_anchors)

        anchor_counts_df = grouped_docs.applyInArrow(
            count_anchors,
            "bucket long, block long, anchors binary, tiles binary, copies binary",
        )
        shared_anchors_df = anchor_counts_df.groupBy("bucket").applyInArrow(
            _find_shared_anchors,
            "block long, bucket long, anchors binary, owners binary, copies binary",
        )
        return grouped_docs.cogroup(shared_anchors_df.groupBy("block")).applyInArrow(
            extract_excerpts,
            "route long, split boolean, block long, start long, doc_id long, content binary",
        )

    def _report(self, docs: pa.Table) -> pa.Table:
        """Return a block's distinct anchors with their first tiles and counts, packed into one row per bucket."""
        runs = self._runs(Block.of(docs))
        anchor_order = runs.anchor.argsort()
        anchor_offsets = run_offsets(runs.anchor[anchor_order])
        first_run = np.minimum.reduceat(anchor_order, anchor_offsets[:-1])
        anchors = runs.anchor[first_run]
        bucket_offsets = run_offsets(anchors >> 32)
        return pa.table(
            {
                "bucket": anchors[bucket_offsets[:-1]] >> 32,
                "block": pa.repeat(docs["block"][0], len(bucket_offsets) - 1),
                "anchors": pack_column(anchors.astype(np.uint32), bucket_offsets),
                "tiles": pack_column(
                    runs.tile[first_run].astype(np.uint16), bucket_offsets
                ),
                "copies": pack_column(
                    np.diff(anchor_offsets).astype(np.uint32), bucket_offsets
                ),
            }
        )

    def _cut(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Select a block's windows whose anchors occur in another document and merge them into excerpts by route."""
        block = Block.of(docs)
        block_id = docs["block"][0].as_py()
        runs = self._runs(block)
        is_shared, owners, counts = _resolve_anchor_owners(
            runs, block_id, shared_anchors
        )
        runs, owners, counts = (
            _AnchorRuns(*(column[is_shared] for column in runs)),
            owners[is_shared],
            counts[is_shared],
        )

        # Round up to a power of two so that most anchors of a passage get the same number of salts.
        num_salts = np.exp2(np.ceil(np.log2(counts / self.lane_copies)).clip(0)).astype(
            np.uint64
        )
        routes = (
            splitmix64(owners) + splitmix64(block_id << 32 | runs.tile) % num_salts
        ).view(np.int64)
        skipped_before = runs.start - sizes_to_offsets(runs.end - runs.start)[:-1]
        excerpt_offsets = run_offsets(routes, num_salts > 1, runs.tile, skipped_before)
        first_run = excerpt_offsets[:-1]
        last_run = excerpt_offsets[1:] - 1
        starts = runs.start[first_run]
        sizes = runs.end[last_run] - runs.start[first_run] + self.window - 1
        return pa.table(
            {
                "route": routes[first_run],
                "split": num_salts[first_run] > 1,
                "block": np.full(len(first_run), block_id),
                "start": starts,
                "doc_id": block.docs["doc_id"]
                .fill_null(np.iinfo(np.int64).max)
                .take(runs.doc[first_run]),
                "content": extract_byte_ranges(block.data, starts, starts + sizes),
            }
        )

    def _runs(self, block: Block) -> _AnchorRuns:
        """Run-length encode a block's windows by anchor. The upper 32 bits of an anchor hold its bucket."""
        window_counts = np.maximum(np.diff(block.bounds) - self.window + 1, 0)
        tile_counts = -(-window_counts // _WINDOWS_PER_TILE)
        tile_docs = np.repeat(np.arange(len(tile_counts)), tile_counts)
        tile_starts = (
            block.bounds[tile_docs]
            + expand_ranges(np.zeros_like(tile_counts), tile_counts) * _WINDOWS_PER_TILE
        )
        tile_ends = np.minimum(
            tile_starts + _WINDOWS_PER_TILE,
            (block.bounds[:-1] + window_counts)[tile_docs],
        )
        is_tile_start = np.zeros(len(block.data), bool)
        is_tile_start[tile_starts] = True

        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for offset in range(0, len(block.data) - self.window + 1, _WINDOWS_PER_BATCH):
            overlap = min(offset, 1)
            minimizers = compute_minimizers(
                block.data[
                    offset - overlap : offset + _WINDOWS_PER_BATCH + self.window - 1
                ],
                self.window,
            )
            is_new_anchor = np.append(True, minimizers[1:] != minimizers[:-1])[overlap:]
            run_starts = np.flatnonzero(
                is_new_anchor | is_tile_start[offset : offset + len(is_new_anchor)]
            )
            starts.append(offset + run_starts)
            hashes.append(splitmix64(minimizers[overlap + run_starts]))
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)

        tile_ids = np.cumsum(is_tile_start[starts]) - 1
        ends = np.minimum(
            np.append(starts, len(block.data))[1:], np.append(tile_ends, 0)[tile_ids]
        )
        in_tile = starts < ends
        num_buckets = -(-self.blocks // _BLOCKS_PER_BUCKET)
        anchors = ((hashes >> 32) * num_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        return _AnchorRuns(
            starts[in_tile],
            ends[in_tile],
            anchors[in_tile],
            tile_ids[in_tile],
            tile_docs[tile_ids[in_tile]],
        )


def compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum k-gram hash of each window, where k is three fifths of the window size and at least 8.

    Shorter k-grams would produce fewer anchors, but more of them would be shared by chance.
    """
    kgram_size = max(8, 3 * window_size // 5)
    words = sliding_uint64(data).copy()
    num_kgrams = len(data) - kgram_size + 1
    hashes = np.zeros(num_kgrams, np.uint64)
    for offset in (*range(0, kgram_size - 8, 8), kgram_size - 8):
        hashes ^= words[offset : offset + num_kgrams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping ranges of a byte array into an Arrow binary array."""
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _find_shared_anchors(reports: pa.Table) -> pa.Table:
    """Find a bucket's anchors that occur in multiple blocks and return their owners and total counts per block."""
    anchors, row_offsets = unpack_column(reports["anchors"], np.uint32)
    sorted_keys = np.sort(
        anchors.astype(np.uint64) << 32 | np.arange(len(anchors), dtype=np.uint64)
    )
    block_counts = np.diff(run_offsets(sorted_keys >> 32))
    shared_idx = (
        sorted_keys[np.repeat(block_counts > 1, block_counts)] & 0xFFFFFFFF
    ).view(np.int64)
    block_counts = block_counts[block_counts > 1]
    group_starts = sizes_to_offsets(block_counts)[:-1]

    block_ids = np.repeat(reports["block"].to_numpy(), np.diff(row_offsets))[shared_idx]
    owners = np.minimum.reduceat(
        block_ids << 16 | unpack_column(reports["tiles"], np.uint16)[0][shared_idx],
        group_starts,
    )
    counts = np.add.reduceat(
        unpack_column(reports["copies"], np.uint32)[0][shared_idx],
        group_starts,
        dtype=np.int64,
    )
    input_order = shared_idx.argsort()
    row_offsets = np.searchsorted(shared_idx[input_order], row_offsets)
    shared_anchors = {
        "block": reports["block"],
        "bucket": reports["bucket"],
        "anchors": pack_column(anchors[shared_idx[input_order]], row_offsets),
        "owners": pack_column(
            np.repeat(owners, block_counts)[input_order], row_offsets
        ),
        "copies": pack_column(
            np.repeat(counts, block_counts)[input_order].astype(np.float32), row_offsets
        ),
    }
    return pa.table(shared_anchors).filter(np.diff(row_offsets) > 0)


def _resolve_anchor_owners(
    runs: _AnchorRuns, block_id: int, shared_anchors: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run, return whether its anchor occurs in another document, the anchor's owner and its global count."""
    anchor_order = runs.anchor.argsort()
    anchor_offsets = run_offsets(runs.anchor[anchor_order])
    first_run = np.minimum.reduceat(anchor_order, anchor_offsets[:-1])
    last_run = np.maximum.reduceat(anchor_order, anchor_offsets[:-1])
    is_shared = runs.doc[first_run] != runs.doc[last_run]
    owners = block_id << 16 | runs.tile[first_run] & 0xFFFF
    counts = np.diff(anchor_offsets).astype(np.float32)

    low_bits, row_offsets = unpack_column(shared_anchors["anchors"], np.uint32)
    cross_block_anchors = (
        np.repeat(shared_anchors["bucket"].to_numpy(), np.diff(row_offsets)) << 32
        | low_bits
    )
    idx = np.searchsorted(runs.anchor[first_run], cross_block_anchors)
    is_shared[idx] = True
    owners[idx], counts[idx] = (
        unpack_column(shared_anchors["owners"], np.int64)[0],
        unpack_column(shared_anchors["copies"], np.float32)[0],
    )

    run_to_anchor = np.empty(len(anchor_order), np.int64)
    run_to_anchor[anchor_order] = np.repeat(
        np.arange(len(first_run)), np.diff(anchor_offsets)
    )
    return is_shared[run_to_anchor], owners[run_to_anchor], counts[run_to_anchor]
