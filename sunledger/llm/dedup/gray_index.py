"""A hierarchical index of fingerprints in Gray code order for Hamming distance joins (based on Tang et al. 2015).

Adjacent fingerprints in Gray code order differ in few bits, so a run of them has many bits in common. Each node of
a binary tree over this order stores a mask of the bits common to all its fingerprints, and their values. When two
trees are traversed together, each differing bit is counted once, at the highest node pair whose masks both include
it, and the count is propagated to the children. Once it exceeds the maximum distance, all pairs below are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of node pairs expanded at a time, which bounds memory regardless of how many pairs match.
_FRONTIER_CHUNK_SIZE = 1 << 12
_MIXED_SET_ID = -1


class IndexLevel(NamedTuple):
    """One level of the tree: each node's common-bit mask, the values of those bits and the range of groups it spans."""

    mask: np.ndarray
    pattern: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit fingerprint in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ fingerprints >> shift
    return fingerprints


def build_index(
    fingerprints: np.ndarray, groups: np.ndarray, height: int
) -> list[IndexLevel]:
    """Build the tree levels, leaves first, from fingerprints sorted by group and Gray rank."""
    levels = [IndexLevel(~np.zeros_like(fingerprints), fingerprints, groups, groups)]
    for _ in range(height):
        children = levels[-1]
        left, right = _child_indices(len(children.mask))
        mask = (
            children.mask[left]
            & children.mask[right]
            & ~(children.pattern[left] ^ children.pattern[right])
        )
        levels.append(
            IndexLevel(
                mask,
                children.pattern[left] & mask,
                children.first_group[left],
                children.last_group[right],
            )
        )
    return levels


def find_close_pairs(
    left_index: list[IndexLevel],
    right_index: list[IndexLevel],
    max_distance: int,
    set_ids: tuple[np.ndarray, np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of leaf pairs that are in the same group and within Hamming distance `max_distance`.

    Both indexes must have the same height. A self-join yields each pair once and also pairs each leaf with itself.

    Args:
        set_ids: The disjoint-set ID of each leaf in each index. The caller may merge sets between chunks. Node
            pairs entirely within one set are then skipped, which avoids enumerating all pairs of a dense cluster.
    """
    root, node_set_ids = np.zeros(1, np.int64), None
    stack = [
        (len(left_index) - 1, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))
    ]
    while stack:
        height, left, right, counted_mask, distances = stack.pop()
        left_level = left_index[height]
        right_level = right_index[height]
        is_valid = (
            (left < len(left_level.mask))
            & (right < len(right_level.mask))
            & ((left <= right) | (left_index is not right_index))
        )
        left, right = left[is_valid], right[is_valid]
        common_mask = left_level.mask[left] & right_level.mask[right]
        new_diff_bits = (
            (left_level.pattern[left] ^ right_level.pattern[right])
            & common_mask
            & ~counted_mask[is_valid]
        )
        distances = distances[is_valid] + np.bitwise_count(new_diff_bits)
        groups_overlap = (
            left_level.first_group[left] <= right_level.last_group[right]
        ) & (right_level.first_group[right] <= left_level.last_group[left])
        candidates = np.flatnonzero(groups_overlap & (distances <= max_distance))
        if node_set_ids:
            left_sets = node_set_ids[0][height][left[candidates]]
            right_sets = node_set_ids[1][height][right[candidates]]
            candidates = candidates[
                (left_sets == _MIXED_SET_ID) | (left_sets != right_sets)
            ]
        if height == 0:
            if len(candidates):
                yield left[candidates], right[candidates]
                node_set_ids = set_ids and [
                    _set_ids_by_level(leaf_set_ids, len(left_index) - 1)
                    for leaf_set_ids in set_ids
                ]
            continue
        for start in range(0, len(candidates), _FRONTIER_CHUNK_SIZE):
            chunk = candidates[start : start + _FRONTIER_CHUNK_SIZE]
            children = (2 * left[chunk, None] + [0, 0, 1, 1]).ravel(), (
                2 * right[chunk, None] + [0, 1, 0, 1]
            ).ravel()
            stack.append(
                (
                    height - 1,
                    *children,
                    common_mask[chunk].repeat(4),
                    distances[chunk].repeat(4),
                )
            )


def _child_indices(num_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each parent's left and right child index in a level of `num_nodes` nodes. A single child is both."""
    left = np.arange(0, num_nodes, 2)
    return left, np.minimum(left + 1, num_nodes - 1)


def _set_ids_by_level(leaf_set_ids: np.ndarray, height: int) -> list[np.ndarray]:
    levels = [leaf_set_ids]
    for _ in range(height):
        left, right = (
            levels[-1][child_idx] for child_idx in _child_indices(len(levels[-1]))
        )
        levels.append(np.where(left == right, left, _MIXED_SET_ID))
    return levels
