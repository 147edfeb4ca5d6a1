"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al. 2001).

Two unit vectors have a cosine similarity of at least `t` exactly when their distance is at most
`epsilon = sqrt(2 - 2t)`, and projecting onto orthonormal axes never increases distances. Vectors are therefore
sorted by their cell in a grid of width epsilon on the leading principal axes, and intervals of that order are joined
recursively: Spark joins runs of blocks, then each task bisects its blocks. Interval pairs whose bounding boxes are
more than epsilon apart are pruned. The result is exact; how much is pruned depends on the variance explained by the
leading axes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import combine_chunks
from sunledger.llm.common.frames import content_hash, skew_aware_left_join
from sunledger.llm.common.vectors import (
    to_list_array,
    to_matrix,
    is_valid_vector,
    rescale_rows,
    normalize_rows,
)
from sunledger.llm.dedup.sorted_join import (
    UnionFind,
    BlockSummary,
    join_blocks,
    with_component_ids,
)
from sunledger.operators.ranking import with_global_row_number
from sunledger.session import checkpoint_to_shared_folder

# Intervals with at most this many rows are compared with a single matrix multiplication.
_LEAF_ROWS = 256
# Total vector components per block, unless `block_rows` is set. Larger blocks are replicated to fewer tasks.
_MAX_BLOCK_VALUES = 1 << 20
# Added to epsilon so that rounding errors never prune a matching pair.
_FLOAT_TOLERANCE = 1e-7


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = 0.93,
    grid_axes: int = 12,
    block_rows: int | None = None,
) -> DataFrame:
    """Link `(vec_id, embedding, label)` rows with the same label and a cosine similarity of at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the minimum ID in its connected component) and `kept` (whether that is its own ID). Other input
    columns are ignored.

    Rows with a null label or a null, zero or non-finite vector are never linked. Shorter vectors are zero-padded.
    Duplicate rows are linked to each other, and identical vectors are deduplicated before comparison. Rows with a
    null ID are linked as usual but never determine a component's ID. Empty input produces empty output.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    is_comparable = F.col("label").isNotNull() & is_valid_vector(F.col("embedding"))
    dedup_key = F.when(is_comparable, content_hash("label", "embedding"))
    rows_df = embeddings_df.select(
        "vec_id", "embedding", F.col("label").alias("group"), dedup_key.alias("key")
    )
    distinct_df = checkpoint_to_shared_folder(
        rows_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.first("group").alias("group"),
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("uses"),
        )
    )
    width = distinct_df.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes = _compute_principal_axes(distinct_df, width)[:, :grid_axes]
    epsilon = math.sqrt(2 - 2 * min_cosine) + _FLOAT_TOLERANCE

    ordered_df = _with_grid_order(distinct_df, axes, epsilon)
    matches_df = checkpoint_to_shared_folder(
        join_blocks(
            ordered_df.select("position", "group", "embedding", "point", "uses"),
            _bounding_box_summary(axes.shape[1], epsilon),
            partial(
                _compare_blocks, width=width, min_cosine=min_cosine, epsilon=epsilon
            ),
            "node long, root long, links long",
            block_rows or max(_MAX_BLOCK_VALUES // width, _LEAF_ROWS),
        )
    )
    nodes_df = ordered_df.selectExpr("position AS node", "key", "first_id", "uses")
    components_df = (
        with_component_ids(nodes_df, matches_df.select("node", "root"))
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr(
            "key", "uses", "component_id", "coalesce(links, 0) + uses - 1 AS n_links"
        )
    )
    # Give non-comparable rows their own join keys, which match nothing and avoid skew on the null key.
    keyed_df = rows_df.select(
        "vec_id", F.coalesce("key", content_hash("vec_id")).alias("key")
    )
    return (
        skew_aware_left_join(
            keyed_df, checkpoint_to_shared_folder(components_df), "key", F.col("vec_id")
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def find_candidate_intervals(
    points: np.ndarray, groups: np.ndarray, one: slice, other: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals into leaf-sized candidate pairs. `one` must not follow `other` in grid order."""
    if (
        not _interval_size(one)
        or not _interval_size(other)
        or groups[one.stop - 1] < groups[other.start]
    ):
        return
    left_points = points[one]
    right_points = points[other]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    if max(_interval_size(one), _interval_size(other)) <= _LEAF_ROWS:
        yield one, other
        return
    if one == other:
        low, high = _split_interval(one)
        pairs = [(low, low), (low, high), (high, high)]
    elif _interval_size(one) > _interval_size(other):
        pairs = [(half, other) for half in _split_interval(one)]
    else:
        pairs = [(one, half) for half in _split_interval(other)]
    for pair in pairs:
        yield from find_candidate_intervals(points, groups, *pair, epsilon)


def _compute_principal_axes(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as matrix columns, in descending order of variance."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    normalize_rows(to_matrix(batch["embedding"], width)),
                    np.ones(len(batch)),
                ]
            )
            moments += augmented.T @ augmented
        nonzero_idx = np.flatnonzero(moments)
        yield pa.record_batch(
            {"entry": nonzero_idx, "value": moments.ravel()[nonzero_idx]}
        )

    partial_moments_df = vectors_df.select("embedding").mapInArrow(
        compute_partial_moments, "entry long, value double"
    )
    sums = (
        partial_moments_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors[
        :, ::-1
    ]


def _with_grid_order(
    vectors_df: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add `point`, each vector's projection onto `axes`, and `position`, its row number by label and grid cell."""

    def project(embeddings: pa.Array) -> pa.Array:
        return to_list_array(normalize_rows(to_matrix(embeddings, len(axes))) @ axes)

    projected_df = vectors_df.withColumn(
        "point", F.arrow_udf(project, "array<double>")("embedding")
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    return with_global_row_number(
        projected_df.withColumn("cell", cell),
        ["group", "cell", "point", "key"],
        "position",
    )


def _bounding_box_summary(num_axes: int, epsilon: float) -> BlockSummary:
    def is_within_epsilon(one: Column, other: Column) -> Column:
        gaps = [
            F.greatest(
                one[f"low{axis}"] - other[f"high{axis}"],
                other[f"low{axis}"] - one[f"high{axis}"],
                F.lit(0.0),
            )
            for axis in range(num_axes)
        ]
        return sum(gap**2 for gap in gaps) <= epsilon**2

    agg_by_side = {"low": F.min, "high": F.max}
    fields = {
        f"{side}{axis}": (agg_func, F.col("point")[axis])
        for axis in range(num_axes)
        for side, agg_func in agg_by_side.items()
    }
    return BlockSummary(fields, is_within_epsilon)


def _compare_blocks(
    table: pa.Table,
    one: slice,
    other: slice,
    width: int,
    min_cosine: float,
    epsilon: float,
) -> pa.Table:
    """Compare two blocks and return each linked vector's local union-find root and number of linked rows."""
    vectors = rescale_rows(to_matrix(table["embedding"], width))
    norms = np.linalg.norm(vectors, axis=1)
    points = to_matrix(table["point"], len(table["point"][0]))
    groups = combine_chunks(table["group"]).dictionary_encode().indices.to_numpy()
    row_counts = table["uses"].to_numpy()
    positions = table["position"].to_numpy()

    # A float32 pre-filter rejects most intervals cheaply. Its threshold is lowered by more than any rounding error.
    unit_vectors_f32 = normalize_rows(vectors).astype(np.float32)
    threshold_f32 = min_cosine - (width + 2) * np.finfo(np.float32).eps

    union_find = UnionFind(len(table))
    link_counts = np.zeros(len(table), np.int64)
    for rows, columns in find_candidate_intervals(points, groups, one, other, epsilon):
        if (unit_vectors_f32[rows] @ unit_vectors_f32[columns].T).max() < threshold_f32:
            continue
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        adjacency = (cosines >= min_cosine) & (groups[rows, None] == groups[columns])
        if rows == columns:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            link_counts[rows] += adjacency @ row_counts[columns]
            link_counts[columns] += row_counts[rows] @ adjacency
            row_idx, col_idx = np.nonzero(adjacency)
            union_find.link(rows.start + row_idx, columns.start + col_idx)
    return pa.table(
        {"node": positions, "root": positions[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _interval_size(interval: slice) -> int:
    return interval.stop - interval.start


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
