"""Per-block functions for the proximity operators.

Each compares two small Arrow tables: a cell's query points (`homes`) and their candidate neighbours (`guests`).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class _Adjacency(NamedTuple):
    """Compressed adjacency matrix of home and guest points, indexed as `near[home, column[guest]]`.

    Guests out of range of every home point share column 0, and guests in range of every home point share column 1.
    Only the remaining boundary guests have their own columns.
    """

    near: np.ndarray
    column: np.ndarray

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the count or total weight of the guests in range of each home point."""
        return self.near @ np.bincount(self.column, weights, self.near.shape[1]).astype(
            np.int64
        )


def local_clusters(homes: pa.Table, guests: pa.Table, chord: float) -> pa.Table:
    """Map linked nodes to the minimum node ID in their local component, with each home point's in-range weight."""
    adjacency = _compute_adjacency(homes, guests, chord)
    home_nodes = homes["node"].to_numpy()
    guest_nodes = guests["node"].to_numpy()
    home_leaders = home_nodes.copy()
    guest_leaders = guest_nodes.copy()
    for row_mask, column_mask in _iter_connected_components(adjacency.near):
        guest_mask = column_mask[adjacency.column]
        home_leaders[row_mask] = guest_leaders[guest_mask] = min(
            home_nodes[row_mask].min(), guest_nodes[guest_mask].min()
        )
    is_relabelled = guest_leaders != guest_nodes
    return pa.table(
        {
            "node": np.concatenate([home_nodes, guest_nodes[is_relabelled]]),
            "leader": np.concatenate([home_leaders, guest_leaders[is_relabelled]]),
            "weight_in_reach": np.pad(
                adjacency.totals(guests["weight"].to_numpy()), (0, is_relabelled.sum())
            ),
        }
    )


def count_in_reach(homes: pa.Table, guests: pa.Table, chord: float) -> pa.Table:
    """Count the guests in range of each home point."""
    return homes.select(["node", "band"]).append_column(
        "in_reach", [_compute_adjacency(homes, guests, chord).totals()]
    )


def value_at_rank(homes: pa.Table, guests: pa.Table, chord: float) -> pa.Table:
    """Return the in-range value at each home point's zero-based `rank`, in ascending order of value."""
    guests = guests.sort_by("value")
    ranks = homes["rank"].to_numpy()[:, None]
    adjacency = _compute_adjacency(homes, guests, chord)
    common_idx = np.flatnonzero(adjacency.column == 1)
    boundary_idx = np.flatnonzero(adjacency.column > 1)
    in_range = adjacency.near[:, 2:]
    boundary_ranks = common_idx.searchsorted(boundary_idx) + in_range.cumsum(axis=1) - 1
    selected_idx = np.append(common_idx, 0)[
        ranks[:, 0] - (in_range & (boundary_ranks < ranks)).sum(axis=1)
    ]
    match_rows, match_columns = np.nonzero(in_range & (boundary_ranks == ranks))
    selected_idx[match_rows] = boundary_idx[match_columns]
    return homes.select(["node", "neighbours"]).append_column(
        "value", guests["value"].take(selected_idx)
    )


def _compute_adjacency(homes: pa.Table, guests: pa.Table, chord: float) -> _Adjacency:
    """Build the adjacency matrix. Points are adjacent if within `chord` and their time intervals, if any, overlap."""
    axes = [(homes[axis].to_numpy(), guests[axis].to_numpy()) for axis in "xyz"]
    maybe_in_range = (
        sum((guest - guest.clip(home.min(), home.max())) ** 2 for home, guest in axes)
        <= chord**2
    )
    in_range_of_all = (
        sum(
            np.maximum(guest - home.min(), home.max() - guest) ** 2
            for home, guest in axes
        )
        <= chord**2
    )
    (home_begins, home_ends), (guest_begins, guest_ends) = _get_time_bounds(
        homes
    ), _get_time_bounds(guests)
    maybe_in_range &= (home_begins.min() < guest_ends) & (
        home_ends.max() > guest_begins
    )
    in_range_of_all &= (home_begins.max() < guest_ends) & (
        home_ends.min() > guest_begins
    )

    boundary_idx = np.flatnonzero(maybe_in_range & ~in_range_of_all)
    in_range = (
        sum(np.subtract.outer(home, guest[boundary_idx]) ** 2 for home, guest in axes)
        <= chord**2
    )
    in_range &= np.less.outer(home_begins, guest_ends[boundary_idx]) & np.greater.outer(
        home_ends, guest_begins[boundary_idx]
    )
    column = in_range_of_all.astype(np.int64)
    column[boundary_idx] = 2 + np.arange(len(boundary_idx))
    return _Adjacency(
        np.hstack([np.tile([False, in_range_of_all.any()], (len(homes), 1)), in_range]),
        column,
    )


def _get_time_bounds(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if "begins" not in points.column_names:
        return np.zeros(len(points), np.int8), np.ones(len(points), np.int8)
    return points["begins"].to_numpy(), points["ends"].to_numpy()


def _iter_connected_components(
    matrix: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column masks for each connected component of a bipartite adjacency matrix."""
    unvisited = matrix.any(axis=1)
    while unvisited.any():
        row_mask = np.zeros(matrix.shape[0], bool)
        column_mask = np.zeros(matrix.shape[1], bool)
        frontier = [unvisited.argmax()]
        while len(frontier):
            row_mask[frontier] = True
            new_columns = matrix[frontier].any(axis=0) & ~column_mask
            column_mask |= new_columns
            frontier = np.flatnonzero(matrix[:, new_columns].any(axis=1) & ~row_mask)
        unvisited &= ~row_mask
        yield row_mask, column_mask
