"""Test SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import re
import string
from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest
import xxhash

from sunledger.llm import queries
from sunledger.llm.dedup.gray_index import build_index, find_close_pairs, gray_ranks
from sunledger.llm.dedup.simhash import (
    build_band_masks,
    drop_near_duplicates,
    simhash_components,
)
from sunledger.llm.dedup.sorted_join import UnionFind
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    make_documents_df,
    min_component_ids,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_sorted_values


def reference_simhash(text, shingle_size=4):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(ids, fingerprints, max_distance):
    pairs = combinations(range(len(ids)), 2)
    return min_component_ids(
        ids,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def test_report_matches_brute_force(spark, corpus, documents):
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in zip(
            ids, fingerprints, brute_force_components(ids, fingerprints, 4)
        )
    ]
    assert_same_rows(queries.simhash_near_duplicates(spark, corpus), expected)


def test_large_near_duplicate_cluster_is_linked_across_blocks(spark):
    rng = Random(5)
    texts = [random_text(rng, 120) for _ in range(60)]
    for _ in range(240):
        words = rng.choice([texts[0], texts[0], texts[-1]]).split()
        words[rng.randrange(120)] = random_text(rng, 1)
        texts.append(" ".join(words))
    result_df = simhash_components(
        with_conflicting_columns(make_documents_df(spark, texts)),
        shingle_words=2,
        max_distance=3,
        block_rows=32,
    )
    expected = brute_force_components(
        range(300), [reference_simhash(text, 2) for text in texts], 3
    )
    assert 100 < expected.count(0) < 240
    assert collect_sorted_values(result_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_keeps_exactly_one_full_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (random_text(Random(seed), 50) for seed in range(3))
    rows = [
        (4, text_a),
        (2, text_a.upper().replace("É", "é").replace("Ü", "ü")),
        (7, text_b),
        (7, text_b),
        (7, text_b + " "),
    ]
    rows += [(7, text_c), (None, text_a), (9, None), (8, "")]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
            DOCUMENTS_SCHEMA,
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "doc_key") == [
        (doc_id, "extra") for doc_id in (2, 7, 7, 8)
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_exactly_the_pairs_within_hamming_distance(distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(1 << 64, size=600, dtype=np.uint64) & np.uint64(
        0xC0F000030000F00F
    )
    groups = rng.integers(3, size=600)
    order = np.lexsort([gray_ranks(values), groups])
    values, groups = values[order], groups[order]
    index = build_index(values, groups, 10)
    actual_pairs = sorted(
        pair
        for chunk in find_close_pairs(index, index, distance)
        for pair in np.transpose(chunk).tolist()
    )
    is_close = (np.bitwise_count(values[:, None] ^ values) <= distance) & (
        groups[:, None] == groups
    )
    assert actual_pairs == np.argwhere(np.triu(is_close)).tolist()


def test_dense_cluster_is_merged_without_enumerating_all_pairs():
    values = np.concatenate([np.arange(4096), np.arange(4096) << 20 | 31 << 40]).astype(
        np.uint64
    )
    index = build_index(values[gray_ranks(values).argsort()], np.zeros(8192), 13)
    union_find = UnionFind(8192)
    pair_count = 0
    for left, right in find_close_pairs(
        index, index, 4, (union_find.roots, union_find.roots)
    ):
        union_find.link(left, right)
        pair_count += len(left)
    assert union_find.roots.tolist() == [0] * 4096 + [4096] * 4096
    assert pair_count < 8192 * sum(comb(12, bits) for bits in range(5)) / 2 / 10


@pytest.mark.parametrize(("groups", "count"), [(0, 5), (10**6, 15), (10**8, 35)])
def test_close_fingerprints_share_a_band_at_every_corpus_size(groups, count):
    masks = build_band_masks(4, groups)
    rng = Random(0)
    assert len(masks) == count and all(
        2 ** mask.bit_count() >= groups for mask in masks
    )
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_gray_ranks_invert_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_ranks(ranks ^ ranks >> 1).tolist() == ranks.tolist()
