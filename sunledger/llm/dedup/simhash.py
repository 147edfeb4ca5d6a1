"""Near-duplicate detection with SimHash fingerprints, joined through a Gray-order hierarchical index.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance `d` agree on `m` of `d + m`
bands, so each gets one blocking key per combination of `m` bands, and each resulting group is sorted by Gray rank.
The upper levels of the index over that order live in a DataFrame and select the candidate block pairs; the lower
levels are built inside the tasks. No matching pair is missed, and the pairs are never materialized as a table.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.frames import content_hash, skew_aware_left_join
from sunledger.llm.common.texts import apply_text_udf
from sunledger.llm.dedup.gray_index import build_index, find_close_pairs, gray_ranks
from sunledger.llm.dedup.sorted_join import (
    UnionFind,
    BlockSummary,
    join_blocks,
    with_component_ids,
)
from sunledger.operators.ranking import with_global_row_number
from sunledger.session import checkpoint_to_shared_folder

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Masks are widened until a block holds _GROUPS_PER_BLOCK typical groups, unless that needs more than _MAX_MASKS masks.
# Both settings only affect performance, not the result.
_GROUPS_PER_BLOCK = 4
_MAX_MASKS = 128
_FINGERPRINT_TYPE = pa.struct({"fingerprint": pa.int64(), "gray_rank": pa.int64()})


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Cluster `(doc_id, text)` rows into connected components, linking fingerprints within `max_distance` bits.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set in the XXH64
    hash of more than half of the text's shingles. A text shorter than `shingle_words` is a single shingle.

    Returns one row per input row with `doc_id`, `fingerprint` (a long) and `component_id` (the component's minimum
    id). Because ids need not be unique, `doc_key` also identifies the row's id and text, and `root` its component.
    Other columns are ignored. Null and blank texts have fingerprint 0; they and duplicate rows are clustered like
    any other row. `component_id` is null only if all ids in the component are null. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 63"
        )
    fingerprint_col = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), _FINGERPRINT_TYPE
    )
    hashed_docs = docs.select(
        "doc_id",
        content_hash("doc_id", "text").alias("doc_key"),
        fingerprint_col.alias("hashed"),
    )
    hashed_docs = checkpoint_to_shared_folder(
        hashed_docs.select("doc_id", "doc_key", "hashed.*")
    )
    distinct_fingerprints = checkpoint_to_shared_folder(
        hashed_docs.groupBy("fingerprint", "gray_rank").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("uses")
        )
    )

    masks = build_band_masks(
        max_distance,
        groups=_GROUPS_PER_BLOCK * distinct_fingerprints.count() / block_rows,
    )
    banded = distinct_fingerprints.select(
        "fingerprint", "gray_rank", F.explode(_band_keys(masks)).alias("group")
    )
    edges = join_blocks(
        with_global_row_number(banded, ["group", "gray_rank"], "position").drop(
            "gray_rank"
        ),
        _common_bits_summary(max_distance),
        partial(_compare_blocks, max_distance=max_distance),
        "node long, root long",
        block_rows,
    )
    components = with_component_ids(
        distinct_fingerprints.selectExpr("fingerprint AS node", "first_id", "uses"),
        edges,
    )
    components = checkpoint_to_shared_folder(
        components.selectExpr("node AS fingerprint", "component_id", "root", "uses")
    )
    clustered = skew_aware_left_join(
        hashed_docs, components, "fingerprint", F.col("doc_id")
    )
    return clustered.select("doc_id", "fingerprint", "component_id", "doc_key", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `simhash_components` component, preserving all columns."""
    clustered = simhash_components(docs, shingle_words, max_distance)
    canonical_keys = (
        clustered.filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("doc_key").alias("doc_key"))
    )
    keyed_docs = docs.select(
        content_hash("doc_id", "text").alias("doc_key"), F.struct("*").alias("doc")
    )
    return (
        keyed_docs.dropDuplicates(["doc_key"])
        .join(canonical_keys, "doc_key", "left_semi")
        .select("doc.*")
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned 64-bit SimHash of a UTF-8 text."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.array(
        [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        np.uint64,
    )
    # Sorting the ranks as signed integers starts halfway through the Gray code, which is safe because it is cyclic.
    return pa.StructArray.from_arrays(
        [fingerprints.view(np.int64), gray_ranks(fingerprints).view(np.int64)],
        _FINGERPRINT_TYPE.names,
    )


def build_band_masks(max_distance: int, groups: float) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` bits agree under at least one of them.

    Each mask is wide enough to produce `groups` distinct keys, as far as `_MAX_MASKS` allows. Wider masks reduce
    collisions between unrelated fingerprints in a larger corpus, but more of them are needed.
    """
    bands_per_mask = 1
    while 2 ** (64 * bands_per_mask // (max_distance + bands_per_mask)) < groups:
        if comb(max_distance + bands_per_mask + 1, max_distance) > _MAX_MASKS:
            break
        bands_per_mask += 1
    num_bands = max_distance + bands_per_mask
    bands = [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            64 * band // num_bands for band in range(num_bands + 1)
        )
    ]
    return [
        sum(selected_bands) for selected_bands in combinations(bands, bands_per_mask)
    ]


def _band_keys(masks: list[int]) -> Column:
    """Return the fingerprint's blocking key under each mask. Hash collisions only add comparisons."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in signed_masks
        )
    )


def _common_bits_summary(max_distance: int) -> BlockSummary:
    def may_link(one: Column, other: Column) -> Column:
        differing_bits = (
            one["ones"]
            .bitwiseAND(other["zeros"])
            .bitwiseOR(one["zeros"].bitwiseAND(other["ones"]))
        )
        return F.bit_count(differing_bits) <= max_distance

    fields = {
        "ones": (F.bit_and, F.col("fingerprint")),
        "zeros": (F.bit_and, F.bitwise_not("fingerprint")),
    }
    return BlockSummary(fields, may_link)


def _compare_blocks(
    table: pa.Table, one: slice, other: slice, max_distance: int
) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs between two blocks."""
    fingerprints = table["fingerprint"].to_numpy()
    groups = table["group"].to_numpy()
    unsigned_fingerprints = fingerprints.view(np.uint64)
    height = len(table).bit_length()
    left_index = build_index(unsigned_fingerprints[one], groups[one], height)
    right_index = (
        left_index
        if one == other
        else build_index(unsigned_fingerprints[other], groups[other], height)
    )
    union_find = UnionFind(len(table))
    for left, right in find_close_pairs(
        left_index,
        right_index,
        max_distance,
        (union_find.roots[one], union_find.roots[other]),
    ):
        union_find.link(one.start + left, other.start + right)
    roots = fingerprints[union_find.roots]
    return pa.table({"node": fingerprints, "root": roots}).filter(fingerprints != roots)
