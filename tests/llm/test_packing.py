"""Test sequence packing against the reference tokenizer, and check the Hilbert curve ordering."""

import os
import zlib
from collections import Counter
from itertools import pairwise, product
from operator import itemgetter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunledger.llm import queries
from sunledger.llm.packing.curve import assemble_sequences, pack_documents
from sunledger.llm.packing.hilbert import hilbert_keys
from sunledger.llm.packing.token_ids import TextEncoder
from tests.llm.corpus import with_conflicting_columns, make_documents_df, random_text
from tests.support import collect_rows, collect_sorted_values

TRICKY_CHARACTERS = "aAbÉéßİŉª 's.,!)\n\t\x1c\x85 ́Σ1"
WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


@pytest.fixture(
    scope="module", params=[WORD_BPE, BYTE_BPE], ids=["by word", "whole texts"]
)
def encoder(request):
    text_encoder = TextEncoder(request.param.read_text(encoding="utf-8"))
    assert text_encoder.by_word == (request.param == WORD_BPE)
    return text_encoder


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from(TRICKY_CHARACTERS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encoder_ids_match_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_every_token_is_packed_exactly_once_without_gaps(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    encodings = [
        tokenizer.encode(row["text"] or "", add_special_tokens=False)
        for row in documents
    ]
    encoded_docs = [
        (row["doc_id"], [*encoding.ids, 1])
        for row, encoding in zip(documents, encodings)
    ]
    token_ids_by_doc = {
        (doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded_docs
    }

    chunks = sorted(
        collect_rows(queries.sequence_packing(spark, corpus)),
        key=itemgetter("sequence_id", "offset"),
    )
    global_offset = 0
    start = 0
    completed_docs = Counter()
    for chunk in chunks:
        doc_key = chunk["doc_id"], chunk["doc_tokens"]
        assert (chunk["sequence_id"], chunk["offset"]) == divmod(
            global_offset, 2048
        ) and chunk["start"] == start
        assert 0 < chunk["length"] <= 2048 - chunk["offset"]
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids_by_doc[doc_key][start : start + chunk["length"]]
        )
        global_offset = global_offset + chunk["length"]
        start = (start + chunk["length"]) % chunk["doc_tokens"]
        completed_docs[doc_key] += start == 0
    assert completed_docs == Counter((doc_id, len(ids)) for doc_id, ids in encoded_docs)
    assert all(
        previous["curve_key"] <= current["curve_key"]
        for previous, current in pairwise(chunks)
    )


def test_groups_documents_by_topic_regardless_of_partitioning(spark):
    rng = Random(0)
    topics = [
        "".join(rng.choices("abcdefghijklmnop ", k=150)).split() for _ in range(5)
    ]
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(topics[i % 5], k=200)) for i in range(200)]
    )

    def get_packing_order(df):
        chunks_df = pack_documents(df, WORD_BPE, end_id=1, sequence_length=512).filter(
            "start = 0"
        )
        return [
            doc_id
            for *_, doc_id in collect_sorted_values(
                chunks_df, "sequence_id", "offset", "doc_id"
            )
        ]

    doc_ids = get_packing_order(docs_df)
    assert doc_ids == get_packing_order(with_conflicting_columns(docs_df))
    assert (
        np.mean(
            [previous % 5 == current % 5 for previous, current in pairwise(doc_ids)]
        )
        > 0.8
    )


@pytest.mark.parametrize(("words", "padding"), [(19, 0), (20, 11)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    chunks_df = pack_documents(
        make_documents_df(spark, ["a " * words]),
        WORD_BPE,
        end_id=70_000,
        sequence_length=16,
    )
    sequences = collect_sorted_values(
        assemble_sequences(chunks_df, pad_id=9, sequence_length=16),
        "sequence_id",
        "ids",
    )
    ids = np.frombuffer(b"".join(content for _, content in sequences), "<u4").tolist()
    assert ids == ids[:1] * words + [70_000] + [9] * padding


def test_sequences_decode_to_original_text(spark):
    text = random_text(Random(1), 300)
    chunks_df = pack_documents(
        make_documents_df(spark, [text]), BYTE_BPE, end_id=50256, sequence_length=64
    )
    ids = np.frombuffer(
        b"".join(
            content for _, content in collect_sorted_values(chunks_df, "start", "ids")
        ),
        "<u4",
    )
    assert Tokenizer.from_file(str(BYTE_BPE)).decode(ids.tolist()) == text


def test_handles_empty_input_and_empty_documents(spark, no_documents):
    assert pack_documents(no_documents, WORD_BPE, end_id=1).collect() == []
    chunks_df = pack_documents(make_documents_df(spark, [None, ""]), WORD_BPE, end_id=1)
    assert collect_sorted_values(chunks_df, "doc_id", "offset", "ids") == [
        (0, 0, b"\1\0\0\0"),
        (1, 1, b"\1\0\0\0"),
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()
