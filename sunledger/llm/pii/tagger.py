"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect PII with a fixed format. The CRF detects context-dependent PII and propagates evidence across the
document: once "Dr. Okafor" is tagged as a name, so is a standalone "Okafor" or "OKAFOR" pages later. Each document
is tagged in full and independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import run_offsets
from sunledger.llm.common.frames import bounded_sample
from sunledger.llm.common.texts import apply_text_udf, sanitized_text
from sunledger.llm.pii.crf import ConditionalRandomField
from sunledger.llm.pii.examples import Span, generate_synthetic_examples
from sunledger.llm.pii.patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    find_pattern_spans,
)
from sunledger.llm.pii.token_graph import EDGE_TYPES, FEATURE_COUNT, TokenGraph

# `number` covers local phone, account and identity numbers; `handle` is a username.
CONTEXT_KINDS = ("name", "address", "number", "birthdate", "handle")
KINDS = (*PATTERN_KINDS, *CONTEXT_KINDS)

_LABELS = ("other", *CONTEXT_KINDS)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_NUM_SYNTHETIC_EXAMPLES = 360


def find_personal_data(
    docs: DataFrame, tagger: ConditionalRandomField | None = None
) -> DataFrame:
    """Add a `spans` column with the PII found in `text`: `kind`, plus `start` and `end` offsets in code points.

    Spans are sorted by start, then by their order in `KINDS`. Spans from different patterns may overlap; the tagger
    (`built_in_tagger` by default) only adds spans that do not overlap them. Null or empty texts have no spans, and
    duplicate rows produce duplicate results. An existing `spans` column is replaced; other columns are preserved.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(
            partial(_find_spans_batch, tagger=tagger or built_in_tagger()), _SPANS_TYPE
        ),
    )


def redact_personal_data(
    docs: DataFrame, tagger: ConditionalRandomField | None = None
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Null texts and all other columns are unchanged.
    """
    redacted = apply_text_udf(
        partial(_redact_batch, tagger=tagger or built_in_tagger()), pa.string()
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def train_tagger(
    annotated_df: DataFrame, max_examples: int = 1000
) -> ConditionalRandomField:
    """Fit a tagger on at most `max_examples` rows of `(text, spans)`. Only spans of `CONTEXT_KINDS` are used."""
    sample = bounded_sample(
        annotated_df.select(sanitized_text().alias("text"), "spans"),
        max_examples,
        "text",
    ).collect()
    return fit_tagger(
        [
            (text, [(span.kind, span.start, span.end) for span in spans or []])
            for text, spans in sample
        ]
    )


@cache
def built_in_tagger() -> ConditionalRandomField:
    """Return the default tagger, trained on synthetic examples. Annotated in-domain texts give a better model."""
    return fit_tagger(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES))


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> ConditionalRandomField:
    """Fit a tagger on `(text, spans)` pairs."""
    token_graph = TokenGraph.of(pa.array([text for text, _ in examples], pa.string()))
    text_indices, starts, ends = token_graph.code_point_spans()
    labels = np.zeros(len(text_indices), np.int64)
    offsets = np.searchsorted(text_indices, np.arange(len(examples) + 1))
    for (_, spans), node_slice in zip(examples, map(slice, offsets, offsets[1:])):
        for kind, start, end in spans:
            if kind in CONTEXT_KINDS:
                labels[node_slice][
                    (starts[node_slice] >= start) & (ends[node_slice] <= end)
                ] = _LABELS.index(kind)
    return ConditionalRandomField.fit(
        token_graph.graph, labels, (len(_LABELS), FEATURE_COUNT, len(EDGE_TYPES))
    )


def find_spans(texts: pa.Array, tagger: ConditionalRandomField) -> list[list[Span]]:
    """Return the sorted PII spans of each text."""
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    pattern_masks = {}
    for text_index in np.flatnonzero(
        np.asarray(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    ).tolist():
        text = texts[text_index].as_py()
        spans_by_text[text_index], pattern_masks[text_index] = list(
            find_pattern_spans(text)
        ), np.zeros(len(text), bool)
        for _, start, end in spans_by_text[text_index]:
            pattern_masks[text_index][start:end] = True
    for text_index, kind, start, end in _find_context_spans(
        TokenGraph.of(texts), tagger
    ):
        if (
            text_index not in pattern_masks
            or not pattern_masks[text_index][start:end].any()
        ):
            spans_by_text[text_index].append((kind, start, end))
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in spans_by_text
    ]


def _find_context_spans(
    token_graph: TokenGraph, tagger: ConditionalRandomField
) -> Iterator[tuple[int, str, int, int]]:
    """Yield `(text_index, kind, start, end)` for each run of tokens with the same predicted PII label."""
    labels = tagger.marginals(token_graph.graph).argmax(axis=0)
    if not labels.any():
        return
    offsets = run_offsets(labels, np.cumsum(~token_graph.continues))
    is_pii = labels[offsets[:-1]] > 0
    text_indices, starts, ends = token_graph.code_point_spans()
    for first, last in zip(offsets[:-1][is_pii], offsets[1:][is_pii] - 1):
        yield int(text_indices[first]), _LABELS[labels[first]], int(starts[first]), int(
            ends[last]
        )


def _find_spans_batch(texts: pa.Array, tagger: ConditionalRandomField) -> pa.Array:
    return pa.array(find_spans(texts, tagger), _SPANS_TYPE)


def _redact_batch(texts: pa.Array, tagger: ConditionalRandomField) -> pa.Array:
    """Return the redacted texts, with null for texts without spans to avoid serializing them back to the JVM."""
    spans_by_text = find_spans(texts, tagger)
    return pa.array(
        [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ],
        pa.string(),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
