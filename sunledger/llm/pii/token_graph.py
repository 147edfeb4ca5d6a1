"""Build the token graph for a skip-chain conditional random field (Sutton and McCallum 2004).

Nodes are the tokens that could be PII. Plain lowercase words have a fixed label and are only used as context. Chain
edges connect adjacent tokens. Skip edges connect each token, at any distance, to its previous occurrence in the
document and to the nearest similar token that is near a cue word. Each node therefore adds at most three edges, and
the graph size is linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.common.arrays import unpack_column
from sunledger.llm.common.texts import TokenizedTexts, build_byte_mask
from sunledger.llm.pii.crf import FeatureGraph
from sunledger.llm.pii.vocabulary import WORD_CLASSES

EDGE_TYPES = ("joined", "parted", "repeat", "similar")

_WORD_BYTES = build_byte_mask(rb"[0-9A-Za-z_\x80-\xFF]")
_CODE_BYTES = build_byte_mask(rb"[0-9_]")
# `none` is the padding value for positions outside the text.
_CLASSES = ("none", "other", *WORD_CLASSES)
_SHAPES = (
    "none",
    "lower",
    "initial",
    "capitalised",
    "upper",
    "code",
    "1-2 digits",
    "3 digits",
    "4 digits",
    "digits",
)
_GAPS = (
    b"none",
    b"other",
    b" ",
    b"-",
    b"/",
    b".",
    b"'",
    b"@",
    b"\n",
    b". ",
    b", ",
    b": ",
    b" @",
    b" (",
    b") ",
    b",\n",
)
_IS_JOINING_GAP = np.array(
    [gap in (b" ", b"-", b"/", b".", b"'", b") ") for gap in _GAPS]
)
_IS_CUE_CLASS = np.array(
    [name not in ("none", "other", "month", "filler", "common") for name in _CLASSES]
)
# Whether a cue word occurs near the token, or near a similar token elsewhere in the document.
_HINTS = ("none", "nearby", "elsewhere")
# Tokens are similar if they share a case-insensitive prefix of this length.
_SIMILARITY_LETTERS = 6

# Each feature template combines token attributes at relative offsets. A token's gap is the separator before it.
_TOKEN_ATTRIBUTES = {"class": _CLASSES, "shape": _SHAPES, "gap": _GAPS, "hint": _HINTS}
_HINT_FEATURE = ("hint", 0)
_FEATURE_TEMPLATES = (
    [_HINT_FEATURE],
    [("shape", 0), _HINT_FEATURE],
    [("gap", 0), _HINT_FEATURE],
    [("shape", 0), ("class", 0)],
    [("shape", 0), ("gap", 0)],
    [("shape", 0), ("gap", 1)],
    [("shape", 0), ("class", -1)],
    [("gap", 0), ("class", -1)],
    [("shape", 0), ("class", -1), ("class", -2)],
    [("shape", 0), ("shape", -1), ("class", -2)],
    [("shape", 0), ("class", -3)],
    [("shape", 0), ("gap", 0), ("shape", -1)],
    [("shape", 0), ("gap", 1), ("shape", 1)],
    [("shape", 0), ("class", 1)],
    [("shape", 0), ("class", 2)],
)
_TEMPLATE_OFFSETS = [
    0,
    *accumulate(
        prod(len(_TOKEN_ATTRIBUTES[attribute]) for attribute, _ in template)
        for template in _FEATURE_TEMPLATES
    ),
]
FEATURE_COUNT = _TEMPLATE_OFFSETS[-1]


@dataclass(frozen=True)
class TokenGraph:
    """Feature graph for a batch of texts, with each node's word index and whether it continues the previous node."""

    words: TokenizedTexts
    nodes: np.ndarray
    continues: np.ndarray
    graph: FeatureGraph

    @classmethod
    def of(cls, texts: pa.Array) -> TokenGraph:
        """Build a single graph for all `texts`. Edges never cross text boundaries."""
        words = TokenizedTexts.of(texts, _WORD_BYTES, split_at_wide_marks=True)
        lowercased = pc.utf8_lower(words.spellings)
        word_attributes = {
            "shape": _classify_shapes(words.spellings, lowercased)[words.codes],
            "class": _classify_words(lowercased)[words.codes],
        }
        nodes = np.flatnonzero(word_attributes["shape"] != _SHAPES.index("lower"))
        text_indices = words.text_of(nodes)
        text_starts = words.word_bounds[text_indices]
        text_ends = words.word_bounds[text_indices + 1]

        def get_attribute(attribute: str, offset: int) -> np.ndarray:
            in_bounds = (nodes + offset >= text_starts + (attribute == "gap")) & (
                nodes + offset < text_ends
            )
            word_indices = np.where(in_bounds, nodes + offset, nodes)
            return in_bounds * (
                _classify_gaps(words, word_indices)
                if attribute == "gap"
                else word_attributes[attribute][word_indices]
            )

        attributes = {
            key: get_attribute(*key)
            for key in {key for template in _FEATURE_TEMPLATES for key in template}
            - {_HINT_FEATURE}
        }
        follows_node = attributes["shape", -1] > _SHAPES.index("lower")
        follows_initial = (attributes["shape", -1] == _SHAPES.index("initial")) & (
            attributes["gap", 0] == _GAPS.index(b". ")
        )
        continues = (
            follows_node & _IS_JOINING_GAP[attributes["gap", 0]] | follows_initial
        )
        has_cue = np.logical_or.reduce(
            [
                _IS_CUE_CLASS[values]
                for (attribute, _), values in attributes.items()
                if attribute == "class"
            ]
        )
        chain_edges = [
            (targets - 1, targets)
            for targets in map(np.flatnonzero, (continues, follows_node & ~continues))
        ]
        repeat_edges, similar_edges = _build_skip_edges(
            lowercased.take(words.codes[nodes]), text_indices, has_cue
        )
        edges = [*chain_edges, repeat_edges, similar_edges]
        edge_types = np.repeat(
            np.arange(len(edges)), [len(sources) for sources, _ in edges]
        )

        attributes[_HINT_FEATURE] = has_cue * _HINTS.index("nearby")
        attributes[_HINT_FEATURE][similar_edges[1]] = _HINTS.index("elsewhere")
        features = np.zeros((len(_FEATURE_TEMPLATES), len(nodes)), np.int64)
        for row, template, template_offset in zip(
            features, _FEATURE_TEMPLATES, _TEMPLATE_OFFSETS
        ):
            for key in template:
                row[:] = row * len(_TOKEN_ATTRIBUTES[key[0]]) + attributes[key]
            row += template_offset
        return cls(
            words,
            nodes,
            continues,
            FeatureGraph(features, *map(np.concatenate, zip(*edges)), edge_types),
        )

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's text index and its start and end offsets within that text, in code points."""
        words = self.words
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
        text_indices = words.text_of(self.nodes)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                words.text_bounds[text_indices],
                words.starts[self.nodes],
                words.ends[self.nodes],
            )
        )
        return text_indices, starts - text_starts, ends - text_starts


def _classify_words(lowercased: pa.Array) -> np.ndarray:
    class_by_word = {
        word: _CLASSES.index(name)
        for name, words in WORD_CLASSES.items()
        for word in words
    }
    vocabulary_indices = (
        pc.index_in(lowercased, pa.array(list(class_by_word))).fill_null(-1).to_numpy()
    )
    return np.array([*class_by_word.values(), _CLASSES.index("other")], np.uint8)[
        vocabulary_indices
    ]


def _classify_shapes(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    token_bytes, offsets = unpack_column(tokens)
    lengths = pc.utf8_length(tokens).to_numpy()
    is_numeric = np.asarray(pc.ascii_is_decimal(tokens))
    conditions = {
        "1-2 digits": is_numeric & (lengths <= 2),
        "3 digits": is_numeric & (lengths == 3),
        "4 digits": is_numeric & (lengths == 4),
        "digits": is_numeric,
        "code": np.diff(
            np.searchsorted(np.flatnonzero(_CODE_BYTES[token_bytes]), offsets)
        )
        > 0,
        "lower": np.asarray(pc.equal(tokens, lowercased)),
        "initial": lengths == 1,
        "upper": np.asarray(pc.utf8_is_upper(tokens)),
    }
    shapes = np.select(
        list(conditions.values()),
        [_SHAPES.index(name) for name in conditions],
        _SHAPES.index("capitalised"),
    )
    return shapes.astype(np.uint8)


def _classify_gaps(words: TokenizedTexts, word_indices: np.ndarray) -> np.ndarray:
    """Classify the separator before each given word by looking up its one or two bytes."""
    gap_lookup = np.full(1 << 16, _GAPS.index(b"other"), np.uint8)
    gap_lookup[[int.from_bytes(gap) for gap in _GAPS[2:]]] = range(2, len(_GAPS))
    starts = words.starts[word_indices]
    gap_lengths = starts - words.ends[word_indices - 1]
    last_byte, second_last_byte = (
        words.data.take(starts - offset, mode="clip").astype(np.int64)
        for offset in (1, 2)
    )
    return gap_lookup[
        np.select(
            [gap_lengths == 1, gap_lengths == 2],
            [last_byte, second_last_byte << 8 | last_byte],
        )
    ]


def _build_skip_edges(
    lowercased: pa.Array, text_indices: np.ndarray, has_cue: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the edges to each token from its previous occurrence, and from the nearest similar token with a cue."""
    eligible_nodes = np.flatnonzero(pc.utf8_length(lowercased).to_numpy() >= 3)

    def group_nodes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        group_keys = (
            text_indices << 32 | values.dictionary_encode().indices.to_numpy()
        )[eligible_nodes]
        order = group_keys.argsort(kind="stable")
        return eligible_nodes[order], group_keys[order]

    nodes, group_keys = group_nodes(lowercased)
    repeat_indices = np.flatnonzero(group_keys[1:] == group_keys[:-1])
    repeat_edges = nodes[repeat_indices], nodes[repeat_indices + 1]

    nodes, group_keys = group_nodes(
        pc.utf8_slice_codeunits(lowercased, 0, _SIMILARITY_LETTERS)
    )
    anchors = np.flatnonzero(has_cue[nodes])
    non_anchors = np.flatnonzero(~has_cue[nodes])
    if not len(anchors):
        return [repeat_edges, (anchors, anchors)]
    prev_anchors, next_anchors = anchors[
        (np.searchsorted(anchors, non_anchors) - [[1], [0]]).clip(0, len(anchors) - 1)
    ]
    nearest_anchors = np.where(
        group_keys[prev_anchors] == group_keys[non_anchors], prev_anchors, next_anchors
    )
    is_similar = group_keys[nearest_anchors] == group_keys[non_anchors]
    return [
        repeat_edges,
        (nodes[nearest_anchors[is_similar]], nodes[non_anchors[is_similar]]),
    ]
