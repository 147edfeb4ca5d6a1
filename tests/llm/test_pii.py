"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.llm import queries
from sunledger.llm.pii.crf import FeatureGraph, ConditionalRandomField
from sunledger.llm.pii.examples import generate_synthetic_examples
from sunledger.llm.pii.patterns import find_pattern_spans
from sunledger.llm.pii.tagger import (
    CONTEXT_KINDS,
    built_in_tagger,
    find_personal_data,
    find_spans,
    redact_personal_data,
    train_tagger,
)
from sunledger.llm.pii.token_graph import EDGE_TYPES, TokenGraph
from tests.llm.corpus import with_conflicting_columns, make_documents_df
from tests.support import assert_same_rows, collect_sorted_values

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"0.+-@ (é٣a",
    "255.",
    "256",
    "1.2.3.4",
    "4111 1111 ",
    "11111111",
    "x.example",
]
FILLER = "the weather was fine that day. " * 200


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        passes_luhn = (
            sum(
                int(part)
                for i, digit in enumerate(digits)
                for part in str(digit * (1 + i % 2))
            )
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "email": True,
            "card": 12 <= len(digits) <= 19 and passes_luhn,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_tagged_spans(*texts, tagger=None):
    spans_per_text = find_spans(pa.array(texts), tagger or built_in_tagger())
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_runs():
    start_time = time.process_time()
    assert not list(
        find_pattern_spans(
            " ".join(
                ["a" * 400_000 + "@", "7" * 400_000 + ".1.1.1", "+1" + "(" * 400_000]
            )
        )
    )
    assert time.process_time() - start_time < 5


def test_report_contains_only_reference_spans(spark, corpus, documents):
    expected = []
    for row in documents:
        spans = sorted(reference_spans(row["text"] or ""), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        }
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialized,
            }
        )
    assert any(row["spans"] for row in expected)
    assert_same_rows(queries.personal_data(spark, corpus), expected)


def test_held_out_examples_are_tagged_accurately():
    examples = generate_synthetic_examples(300, seed=1)
    spans_per_text = find_spans(
        pa.array([text for text, _ in examples]), built_in_tagger()
    )
    predicted = {
        (i, span)
        for i, spans in enumerate(spans_per_text)
        for span in spans
        if span[0] in CONTEXT_KINDS
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_detects_contextual_pii_missed_by_patterns():
    text = (
        "My name is Zanele Dube and I live at 12 Acacia Road. I was born on 3 March 1984, phone 011-555-0199, "
        "username: zdube84. We toured The United Nations in 2019."
    )
    kinds = ["name", "address", "birthdate", "number", "handle"]
    values = [
        "Zanele Dube",
        "12 Acacia Road",
        "3 March 1984",
        "011-555-0199",
        "zdube84",
    ]
    assert extract_tagged_spans(text) == [list(zip(kinds, values))]


def test_context_cue_propagates_to_distant_mentions_only_within_document():
    mentions = f"Okafor said that Lisbon is nice. {FILLER}and later OKAFOR left in Okafors car."
    spans_with_cue, spans_without_cue = extract_tagged_spans(
        f"{mentions} {FILLER}We met Dr. Okafor there.", mentions
    )
    assert (spans_with_cue, spans_without_cue) == (
        [("name", name) for name in ("Okafor", "OKAFOR", "Okafors", "Okafor")],
        [],
    )


def test_context_cue_propagation_requires_skip_edges():
    pairwise = built_in_tagger().pairwise * [
        name not in ("repeat", "similar") for name in EDGE_TYPES
    ]
    linear_chain_crf = ConditionalRandomField(built_in_tagger().unary, pairwise)
    text = f"We met Dr. Okafor there. {FILLER}Okafor said so."
    assert [
        len(extract_tagged_spans(text, tagger=tagger)[0])
        for tagger in (built_in_tagger(), linear_chain_crf)
    ] == [2, 1]


def test_edge_count_is_linear_for_repeated_token():
    graph = TokenGraph.of(pa.array(["Dr. " + "Okafor " * 20_000])).graph
    assert len(graph.one) <= 3 * 20_000


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([(0, 1), (1, 2), (1, 3)], 1e-5), ([(0, 1), (1, 2), (2, 3), (0, 3)], 0.02)],
)
def test_marginals_match_exact_enumeration(edges, tolerance):
    rng = np.random.default_rng(0)
    crf = ConditionalRandomField(
        rng.normal(size=(3, 4)), rng.normal(size=(3, 3, 2)) / 2
    )
    graph = FeatureGraph(
        np.arange(4)[None], *np.transpose(edges), np.arange(len(edges)) % 2
    )
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_scores = crf.pairwise[
            labels[graph.one], labels[graph.other], graph.edge_types
        ]
        exact[labels, range(4)] += np.exp(
            crf.unary[labels, range(4)].sum() + pairwise_scores.sum()
        )
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_tagger_learns_from_annotated_texts(spark):
    rows = [
        (f"ask {name} about It", [("name", 4, 4 + len(name))])
        for name in ("Ayo", "Bongani", "Chidi", "Dineo")
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    annotated_df = spark.createDataFrame([*rows, (None, None)], schema)
    assert extract_tagged_spans(
        "ask Esi about It", tagger=train_tagger(annotated_df)
    ) == [[("name", "Esi")]]


def test_redaction_handles_overlapping_spans_and_preserves_columns(spark):
    texts = [
        "é😀 Mrs. Müller: m@x.example, 192.0.2.1.",
        "+4111 1111 1111 116 or 4111111111111111@x.example",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "plain"])
    )
    redacted_df = redact_personal_data(docs_df)
    expected = ["é😀 Mrs. [NAME]: [EMAIL], [IP].", "[PHONE] or [EMAIL]", None, "plain"]
    assert collect_sorted_values(redacted_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert redacted_df.columns == find_personal_data(docs_df).columns == docs_df.columns


def test_empty_input_returns_no_rows(no_documents):
    assert find_personal_data(no_documents).collect() == []
