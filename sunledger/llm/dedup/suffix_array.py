"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan 2009) and permuted LCP arrays (Kärkkäinen et al. 2009)."""

from __future__ import annotations

import numpy as np

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    expand_ranges,
    run_offsets,
)

# Marks a slot that the current scan has not filled yet.
_PENDING = -1
# Below this many filled slots, a scalar loop is faster than a vectorized scan.
_MIN_VECTORIZED_BATCH = 48


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    If a suffix and its predecessor are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining, irreducible values are computed by comparing bytes.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    preceding_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    positions = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[predecessors])

    words = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    starts = positions
    pred_positions = predecessors[positions]
    while len(starts):
        diff_bits = words[positions] ^ words[pred_positions]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(positions, pred_positions),
        )
        match_ends[starts] = positions + matched_bytes
        is_full_match = matched_bytes == 8
        starts = starts[is_full_match]
        positions = positions[is_full_match] + 8
        pred_positions = pred_positions[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    names = _name_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(names):
        sorted_lms = lms_positions[_sort_suffixes(names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next suffix). The last suffix counts as S-type."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    sizes = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    is_new = np.ones(len(starts), bool)
    if len(same_size):
        positions = expand_ranges(starts[same_size], sizes[same_size])
        mismatches = (
            text[positions]
            != text[
                positions
                + np.repeat(starts[same_size + 1] - starts[same_size], sizes[same_size])
            ]
        )
        is_new[same_size + 1] = np.logical_or.reduceat(
            mismatches, sizes_to_offsets(sizes[same_size])[:-1]
        )
    names = np.empty(len(starts), np.int32)
    names[lms_order] = np.cumsum(is_new, dtype=np.int32) - 1
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """From ordered LMS suffixes, induce the L-type suffixes left to right, then the S-type suffixes right to left."""
    bucket_sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Unused slots hold suffix 0, which has no predecessor and so induces nothing.
    suffix_array = np.where(is_s_slot, 0, _PENDING)
    _append_to_buckets(
        suffix_array, bucket_offsets[1::2].copy(), text[lms_suffixes], lms_suffixes
    )
    _scan(suffix_array, bucket_offsets[:-1:2].copy(), np.roll(text * ~is_s_type, 1))

    np.putmask(suffix_array[1:], is_s_slot[1:], _PENDING)
    reversed_array = suffix_array[::-1].copy()
    _scan(
        reversed_array, len(text) - bucket_offsets[2::2], np.roll(text * is_s_type, 1)
    )
    return reversed_array[::-1]


def _scan(
    suffix_array: np.ndarray, heads: np.ndarray, pred_buckets: np.ndarray
) -> None:
    """Scan `suffix_array` once, appending each suffix's predecessor to bucket `pred_buckets[suffix]` if nonzero.

    All slots before the next pending one are final, so they are processed as one batch.
    """
    slots_view = memoryview(suffix_array)
    heads_view = memoryview(heads)
    buckets_view = memoryview(pred_buckets)
    pos, batch_size = 0, _MIN_VECTORIZED_BATCH
    while pos < len(suffix_array):
        lookahead = suffix_array[pos : pos + 4 * batch_size + 1024]
        min_index = int(lookahead.argmin())
        batch_size = (
            min_index if slots_view[pos + min_index] == _PENDING else len(lookahead)
        )
        if batch_size >= _MIN_VECTORIZED_BATCH:
            buckets = pred_buckets[lookahead[:batch_size]]
            inducing_indices = (buckets != 0).nonzero()[0]
            _append_to_buckets(
                suffix_array,
                heads,
                buckets[inducing_indices],
                lookahead[inducing_indices] - 1,
            )
        else:
            batch_size = _MIN_VECTORIZED_BATCH
            for suffix in slots_view[pos : pos + batch_size]:
                if bucket := buckets_view[suffix]:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        pos += batch_size


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Write suffixes at the heads of their buckets, preserving input order, and advance the heads."""
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets[sort_indices].astype(np.int64)
    slots = heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    suffix_array[slots] = suffixes[sort_indices]
    heads[buckets] = slots + 1
