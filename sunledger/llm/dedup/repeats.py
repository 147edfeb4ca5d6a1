"""Remove substrings that also occur in an earlier document, using per-shard suffix arrays.

`anchors` partitions potentially duplicated text into shards of bounded size. In a shard's suffix array, identical
windows are adjacent and their longest common prefix (LCP) is at least the window size, so a single pass finds the
first document containing each window. For hot passages that were salted, only the first occurrences within each
salt are passed on for a global exact comparison. The whole job is a single deterministic plan, so Spark can
recompute any lost partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    pack_column,
    expand_ranges,
    run_offsets,
    slice_by_size,
    unpack_column,
    combine_chunks,
)
from sunledger.llm.dedup.anchors import Block, WindowRouter, extract_byte_ranges
from sunledger.llm.dedup.suffix_array import build_permuted_lcp, build_suffix_array

# Target amount of text per suffix sort. A route is never split across batches.
_SORT_BATCH_BYTES = 1 << 20
# Per-row overhead in a block, in addition to the text.
_ROW_BYTES = 32
# Maximum number of identical rows that one collapsed row can represent.
_MAX_TIMES = 100_000
_NO_DOC_ID = np.iinfo(np.int64).max

# Each row marks `windows` consecutive windows from each offset in `starts` as duplicates. If `window` is set, they
# are only candidates, confirmed when that window occurs in an earlier document under another salt.
_MATCHES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "starts": pa.list_(pa.int64()),
        "windows": pa.int64(),
        "window": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    lane_copies: int = 512,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` from `(doc_id, text)` that also occur in a document with a lower ID.

    Matches are evaluated on the original input, may overlap and never span documents. Returns one row per input row
    with `doc_id`, `n_bytes`, `removed` (the maximal removed spans as `start` and `end` UTF-8 byte offsets) and `kept`
    (the remaining bytes; a span boundary can split a character). `block_bytes` and `lane_copies` bound task memory
    and do not affect the result. Other input columns are ignored.

    Null text is treated as empty. Duplicates within a document are retained, and rows with the same ID are not
    deduplicated against each other. Null IDs sort last. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    grouped_docs, num_blocks = _in_blocks(docs_df, block_bytes)

    def find_matches(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_bytes)

    def remove_spans(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_duplicate_spans(Block.of(block), duplicates, min_bytes)

    excerpts_df = WindowRouter(min_bytes, num_blocks, lane_copies).excerpts(
        grouped_docs
    )
    shards = excerpts_df.withColumn(
        "shard", F.pmod(F.xxhash64("route"), F.lit(num_blocks))
    ).groupBy("shard")
    matches_df = shards.applyInArrow(find_matches, from_arrow_schema(_MATCHES_SCHEMA))
    # Confirmed matches have a null `window`, so partition them by document to avoid skew.
    window_spec = Window.partitionBy(
        "window", F.when(F.col("window").isNull(), F.hash("block", "doc_id"))
    )
    duplicates_df = (
        matches_df.withColumn("first_doc", F.min("doc_id").over(window_spec))
        .where("window IS NULL OR doc_id > first_doc")
        .select("block", "starts", "windows")
    )
    result_df = grouped_docs.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary, times long",
    )
    return result_df.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).drop(
        "times"
    )


def _in_blocks(docs_df: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Hash-partition documents into blocks of about `block_bytes` and return the grouped rows and the block count.

    Rows with the same ID and text hash to the same block. If any would overflow their block, identical rows are
    collapsed, with their count stored in `times`.
    """
    rows_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "binary(coalesce(string(text), '')) AS content",
        "1L AS times",
    )
    row_hash = F.xxhash64("doc_id", "content")
    row_bytes = F.length("content") + _ROW_BYTES
    sizes_df = rows_df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "coalesce(sum(together), 0)", "coalesce(max(together - one), 0)"
    ).first()
    if max_duplicate_bytes > block_bytes:
        counts_df = rows_df.groupBy("doc_id", "content").count()
        remaining = F.explode(F.sequence("count", F.lit(1), F.lit(-_MAX_TIMES)))
        rows_df = counts_df.withColumn("left", remaining).selectExpr(
            "doc_id", "content", f"least(left, {_MAX_TIMES}) AS times"
        )
    num_blocks = total_bytes // block_bytes + 1
    return (
        rows_df.withColumn("block", F.pmod(row_hash, F.lit(num_blocks))).groupBy(
            "block"
        ),
        num_blocks,
    )


def _search_shard(excerpts: pa.Table, window_size: int) -> pa.Table:
    excerpts = excerpts.sort_by("route")
    route_offsets = run_offsets(excerpts["route"].to_numpy())
    route_bytes = np.add.reduceat(
        pc.binary_length(excerpts["content"]).to_numpy(),
        route_offsets[:-1],
        dtype=np.int64,
    )
    batches = [
        excerpts[route_offsets[chunk.start] : route_offsets[chunk.stop]]
        for chunk in slice_by_size(route_bytes, _SORT_BATCH_BYTES)
    ]
    return pa.concat_tables(
        _find_duplicate_windows(batch, window_size) for batch in batches
    )


def _find_duplicate_windows(excerpts: pa.Table, window_size: int) -> pa.Table:
    """Return runs of windows found in an earlier document of this batch, plus unresolved windows of salted routes."""
    block_ids, doc_ids, starts, is_salted = (
        excerpts[name].to_numpy() for name in ("block", "doc_id", "start", "split")
    )
    contents = combine_chunks(excerpts["content"]).dictionary_encode()
    codes, (data, bounds) = contents.indices.to_numpy(), unpack_column(
        contents.dictionary
    )
    ids_by_position = _assign_window_ids(data, window_size)

    window_counts = np.diff(bounds)[codes] - window_size + 1
    window_to_excerpt = np.repeat(np.arange(len(codes), dtype=np.int32), window_counts)
    positions = expand_ranges(bounds[codes], window_counts)
    window_ids = ids_by_position[positions]
    window_doc_ids = doc_ids[window_to_excerpt]
    first_doc_ids = np.full(len(data), _NO_DOC_ID)
    np.minimum.at(first_doc_ids, window_ids, window_doc_ids)
    is_duplicate = first_doc_ids[window_ids] < window_doc_ids

    def build_matches(
        window_idx: np.ndarray,
        row_offsets: np.ndarray,
        run_lengths: np.ndarray,
        content: pa.Array,
    ) -> pa.Table:
        excerpt_idx = window_to_excerpt[window_idx]
        start_lists = pa.ListArray.from_arrays(
            row_offsets, (starts - bounds[codes])[excerpt_idx] + positions[window_idx]
        )
        first_excerpts = excerpt_idx[row_offsets[:-1]]
        return pa.table(
            [
                block_ids[first_excerpts],
                doc_ids[first_excerpts],
                start_lists,
                run_lengths,
                content,
            ],
            schema=_MATCHES_SCHEMA,
        )

    run_bounds = run_offsets(is_duplicate, window_to_excerpt)
    duplicate_runs = np.flatnonzero(is_duplicate[run_bounds[:-1]])
    confirmed = build_matches(
        run_bounds[duplicate_runs],
        np.arange(len(duplicate_runs) + 1),
        np.diff(run_bounds)[duplicate_runs],
        pa.nulls(len(duplicate_runs), pa.binary()),
    )

    candidate_idx = np.flatnonzero(is_salted[window_to_excerpt] & ~is_duplicate)
    candidate_idx = candidate_idx[
        np.lexsort(
            [block_ids[window_to_excerpt[candidate_idx]], window_ids[candidate_idx]]
        )
    ]
    row_offsets = run_offsets(
        window_ids[candidate_idx], block_ids[window_to_excerpt[candidate_idx]]
    )
    window_starts = positions[candidate_idx[row_offsets[:-1]]]
    candidates = build_matches(
        candidate_idx,
        row_offsets,
        np.ones_like(window_starts),
        extract_byte_ranges(data, window_starts, window_starts + window_size),
    )
    return pa.concat_tables([confirmed, candidates])


def _assign_window_ids(data: np.ndarray, window_size: int) -> np.ndarray:
    """Assign an ID to each position in `data`. Two positions share an ID exactly when their windows are identical."""
    suffix_array = build_suffix_array(data)
    window_ids = np.empty(len(data), np.int32)
    window_ids[suffix_array] = (
        np.cumsum(
            (build_permuted_lcp(data, suffix_array) < window_size)[suffix_array],
            dtype=np.int32,
        )
        - 1
    )
    return window_ids


def _remove_duplicate_spans(
    block: Block, duplicates: pa.Table, window_size: int
) -> pa.Table:
    """Merge a block's duplicate windows into per-document spans and remove those spans from the texts."""
    start_lists = combine_chunks(duplicates["starts"])
    starts = start_lists.flatten().to_numpy()
    ends = (
        starts
        + np.repeat(
            duplicates["windows"].to_numpy(), start_lists.value_lengths().to_numpy()
        )
        + window_size
        - 1
    )
    sort_order = starts.argsort()
    starts = starts[sort_order]
    max_ends = np.maximum.accumulate(ends[sort_order])
    doc_idx = np.searchsorted(block.bounds, starts, side="right") - 1
    merge_offsets = run_offsets(doc_idx, np.cumsum(starts > np.roll(max_ends, 1)))
    starts = starts[merge_offsets[:-1]]
    ends = max_ends[merge_offsets[1:] - 1]
    doc_idx = doc_idx[merge_offsets[:-1]]

    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    retained_bytes = block.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    span_bounds = np.searchsorted(starts, block.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - block.bounds[doc_idx], ends - block.bounds[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_bytes": np.diff(block.bounds),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": pack_column(
                retained_bytes,
                block.bounds - sizes_to_offsets(ends - starts)[span_bounds],
            ),
            "times": block.docs["times"],
        }
    )
