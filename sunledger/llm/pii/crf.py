"""Pairwise conditional random field (CRF) on arbitrary graphs, trained and evaluated with loopy belief propagation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_INFERENCE_ITERATIONS = 6


class FeatureGraph(NamedTuple):
    """CRF input: feature indices of shape (templates, nodes), plus the two endpoints and the type of each edge."""

    features: np.ndarray
    one: np.ndarray
    other: np.ndarray
    edge_types: np.ndarray


@dataclass(frozen=True)
class ConditionalRandomField:
    """CRF with unary log potentials per (label, feature) and pairwise log potentials per (label, label, edge type).

    Edges of the same type share their potentials. Labels are the first axis of every array, so the long node or edge
    axis is contiguous in memory.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: FeatureGraph,
        labels: np.ndarray,
        sizes: tuple[int, int, int],
        steps: int = 80,
        l2_penalty: float = 0.05,
    ) -> ConditionalRandomField:
        """Maximize the L2-regularized log-likelihood with Adam, using beliefs as approximate marginals.

        `sizes` holds the number of labels, features and edge types.
        """
        label_count, feature_count, edge_type_count = sizes
        model = cls(
            np.zeros((label_count, feature_count), np.float32),
            np.zeros((label_count, label_count, edge_type_count), np.float32),
        )
        one_hot_labels = (np.arange(label_count)[:, None] == labels).astype(np.float32)
        observed_pairs = np.zeros_like(model.pairwise)
        np.add.at(
            observed_pairs,
            (labels[graph.one], labels[graph.other], graph.edge_types),
            1,
        )
        moments = [
            np.zeros((2, *weights.shape)) for weights in (model.unary, model.pairwise)
        ]
        for step in range(1, steps + 1):
            beliefs, expected_pairs = model._expectations(graph)
            residuals = np.tile(one_hot_labels - beliefs, len(graph.features))
            gradients = (
                _scatter_add(graph.features.ravel(), residuals, feature_count),
                observed_pairs - expected_pairs,
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                (model.unary, model.pairwise), gradients, moments
            ):
                gradient = gradient - l2_penalty * weights
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.05 * (gradient**2 - second_moment)
                learning_rate = 0.25 * (1 - step / (steps + 1))
                weights += (
                    learning_rate
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
                )
        return model

    def marginals(self, graph: FeatureGraph) -> np.ndarray:
        """Return each node's approximate label probabilities, which are exact for a forest of small diameter."""
        log_beliefs, _ = self._propagate(graph)
        return _softmax(log_beliefs)

    def _propagate(self, graph: FeatureGraph) -> tuple[np.ndarray, np.ndarray]:
        """Run synchronous sum-product message passing. Return the log beliefs and the log messages to each endpoint."""
        unary_scores = sum(
            self.unary.take(feature_ids, axis=1) for feature_ids in graph.features
        )
        edge_count = len(graph.one)
        factors = np.exp(self.pairwise)
        edges_by_type = [
            np.flatnonzero(graph.edge_types == edge_type)
            for edge_type in range(factors.shape[2])
        ]
        endpoints = np.concatenate([graph.one, graph.other])
        log_beliefs = unary_scores
        messages = np.zeros((len(unary_scores), 2 * edge_count), np.float32)
        for _ in range(_INFERENCE_ITERATIONS):
            # Cavity distributions: each endpoint's belief, excluding the message it received over this edge.
            cavities = _softmax(log_beliefs.take(endpoints, axis=1) - messages)
            for edge_type, edges in enumerate(edges_by_type):
                messages[:, edges] = factors[..., edge_type] @ cavities.take(
                    edge_count + edges, axis=1
                )
                messages[:, edge_count + edges] = factors[
                    ..., edge_type
                ].T @ cavities.take(edges, axis=1)
            messages = np.log(messages / messages.max(axis=0))
            log_beliefs = unary_scores + _scatter_add(
                endpoints, messages, unary_scores.shape[1]
            )
        return log_beliefs, messages

    def _expectations(self, graph: FeatureGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return the node beliefs and the expected edge counts per label pair and edge type."""
        log_beliefs, messages = self._propagate(graph)
        left_cavities, right_cavities = np.split(
            _softmax(
                log_beliefs[:, np.concatenate([graph.one, graph.other])] - messages
            ),
            2,
            axis=1,
        )
        expected_pairs = np.exp(self.pairwise)
        for edge_type in range(expected_pairs.shape[2]):
            left, right = (
                cavities[:, graph.edge_types == edge_type]
                for cavities in (left_cavities, right_cavities)
            )
            normalizers = (left * (expected_pairs[..., edge_type] @ right)).sum(axis=0)
            expected_pairs[..., edge_type] *= left / normalizers @ right.T
        return _softmax(log_beliefs), expected_pairs


def _softmax(logits: np.ndarray) -> np.ndarray:
    # Clamp the exponent to avoid denormal floats, which are very slow.
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -30))
    return exp_logits / exp_logits.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)
