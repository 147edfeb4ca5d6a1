"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe 2009)."""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from sunledger.llm.common.vectors import normalize_rows

# K-means need not converge: splits only affect the index structure, and recall is calibrated afterwards.
_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as each node's centroid and the half-open range of its child node ids. The root is node 0."""

    centres: np.ndarray
    children: list[tuple[int, int]]

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        branching: int,
        leaf_rows: int,
        max_nodes: float = math.inf,
    ) -> KMeansTree:
        """Split unit vectors with spherical k-means until each node has at most `leaf_rows`, or only duplicates.

        Nodes are split breadth-first, and only while the tree stays within `max_nodes`.
        """
        rng = np.random.default_rng(0)
        centroids = [np.zeros(vectors.shape[1])]
        children = []
        queue = deque([vectors])
        while queue:
            node_vectors, first_child = queue.popleft(), len(centroids)
            num_clusters = min(branching, len(node_vectors) // leaf_rows + 1)
            if (
                len(node_vectors) > leaf_rows
                and first_child + num_clusters <= max_nodes
            ):
                child_centroids, assignments = _spherical_kmeans(
                    node_vectors, num_clusters, rng
                )
                if len(nonempty_clusters := np.unique(assignments)) > 1:
                    centroids.extend(child_centroids[nonempty_clusters])
                    queue.extend(
                        node_vectors[assignments == cluster]
                        for cluster in nonempty_clusters
                    )
            children.append((first_child, len(centroids)))
        return cls(np.array(centroids), children)

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a new tree in which each given leaf becomes the root of its subtree."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            children[leaf], *descendant_ranges = (
                (start + offset, end + offset) for start, end in subtree.children
            )
            children += descendant_ranges
            centroids.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each unit vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.children[node]
            if start == end:
                leaves[rows] = node
            else:
                nearest_child = start + (
                    vectors[rows] @ self.centres[start:end].T
                ).argmax(axis=1)
                stack.extend(
                    (child, rows[nearest_child == child])
                    for child in np.unique(nearest_child)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritizing unexplored branches by centroid cosine similarity."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            start, end = self.children[node]
            if start == end:
                yield node
            else:
                for branch in zip(
                    (-self.centres[start:end] @ query).tolist(), range(start, end)
                ):
                    heapq.heappush(heap, branch)


def _spherical_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` centroids, initialized with k-means++, and each vector's cluster assignment."""
    seeds, distances = [], np.full(len(vectors), 2.0)
    while len(seeds) < k and distances.max() > 1e-12:
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        distances = np.minimum(distances, (1 - vectors @ seeds[-1]).clip(0))
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        centroids = normalize_rows(membership.astype(float) @ vectors)
    return centroids, (vectors @ centroids.T).argmax(axis=1)
