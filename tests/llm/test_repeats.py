"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

import hashlib
import os
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.llm import queries
from sunledger.llm.dedup.anchors import WindowRouter
from sunledger.llm.dedup.repeats import remove_duplicate_substrings
from sunledger.llm.dedup.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_sorted_values

FRAGMENTS = [b"a", b"b", b"ab", b"aab" * 9, b"\0", b"\xff", b"\0" * 20]


def brute_force_remove_repeats(rows, window_size):
    docs = [
        (row["doc_id"] is None, row["doc_id"] or 0, (row["text"] or "").encode())
        for row in rows
    ]
    first_seen = {}
    for *sort_key, text in sorted(docs):
        for pos in range(len(text) - window_size + 1):
            first_seen.setdefault(text[pos : pos + window_size], sort_key)
    for row, (*sort_key, text) in zip(rows, docs):
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if first_seen[text[pos : pos + window_size]] < sort_key:
                removed_mask[pos : pos + window_size] = b"x" * window_size
        yield {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "removed": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"x+", removed_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removed_mask) if not is_removed
            ),
        }


def assert_suffix_and_lcp_arrays(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(b"".join))
def test_suffix_arrays_of_repetitive_texts(text):
    assert_suffix_and_lcp_arrays(text)


def test_suffix_arrays_of_long_and_deeply_recursive_texts():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (
        fibonacci,
        random_text(Random(0), 2500).encode(),
        Random(0).randbytes(9000),
    ):
        assert_suffix_and_lcp_arrays(text)


def test_report_matches_brute_force(spark, corpus, documents):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_remove_repeats(documents, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus), expected)


@pytest.fixture(scope="module")
def hot_texts():
    """Return texts where a third are near-duplicates of one passage and another third contain overlapping excerpts of it."""
    rng = Random(11)
    passage = random_text(rng, 70)
    positions = [rng.randrange(len(passage)) for _ in range(100)]
    texts = [passage[:pos] + "#" + passage[pos + 1 :] for pos in positions] + [
        random_text(rng, 30) for _ in positions
    ]
    texts += [
        random_text(rng, 5) + passage[pos // 2 : pos + 60] + random_text(rng, 5)
        for pos in positions
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("size", "block_bytes", "lane_copies"),
    [(50, 20_000, 2), (13, 200_000, 16), (8, 1 << 22, 512)],
)
def test_matches_brute_force_across_partitioning_settings(
    spark, hot_texts, size, block_bytes, lane_copies
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(hot_texts)
    ] + edge_case_documents()
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        size,
        block_bytes,
        lane_copies,
    )
    assert_same_rows(result_df, brute_force_remove_repeats(rows, size))


def test_hot_passage_is_spread_across_routes_and_unique_text_is_not_shuffled(
    spark, hot_texts
):
    docs_df = make_documents_df(spark, hot_texts).selectExpr(
        "doc_id % 4 AS block", "doc_id", "binary(text) AS content"
    )
    excerpts_df = (
        WindowRouter(window=50, blocks=4, lane_copies=8)
        .excerpts(docs_df.groupBy("block"))
        .cache()
    )
    assert (
        max(
            collect_sorted_values(
                excerpts_df.groupBy("route").agg(
                    F.count_distinct("doc_id").alias("docs")
                ),
                "docs",
            )
        )
        < 25
    )
    assert excerpts_df.select("doc_id").distinct().count() <= 200


def test_duplicate_rows_exceeding_block_size_each_produce_output(
    spark, hot_texts, monkeypatch
):
    monkeypatch.setattr("sunledger.llm.dedup.repeats._MAX_TIMES", 64)
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(hot_texts[:40])
    ]
    rows += [{"doc_id": None, "text": hot_texts[0]}] * 200
    assert_same_rows(
        remove_duplicate_substrings(
            make_df(spark, rows, DOCUMENTS_SCHEMA), block_bytes=5000
        ),
        brute_force_remove_repeats(rows, 50),
    )


def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    text = "".join(map(chr, range(33, 127)))
    result_df = remove_duplicate_substrings(
        make_documents_df(
            spark, [text[:60], text[60:], text[:49], text[5:55], text[30:90]]
        )
    )
    assert [
        len(kept) for _, kept in collect_sorted_values(result_df, "doc_id", "kept")
    ] == [60, 34, 49, 0, 60]


def test_handles_empty_input_and_short_documents(spark, no_documents):
    assert remove_duplicate_substrings(no_documents).collect() == []
    assert collect_sorted_values(
        remove_duplicate_substrings(make_documents_df(spark, [None, "", "ab"])), "kept"
    ) == [b"", b"", b"ab"]
