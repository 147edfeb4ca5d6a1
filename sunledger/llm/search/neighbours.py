"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

Exact neighbours are computed for a bounded sample of the queries, and the number of leaf visits is increased until
the sample reaches the target recall. Each query is then routed to the shards that contain its best leaves. Shards
have a fixed size: small leaves share a shard and an oversized leaf is split across several. A shard that receives
many queries is salted and replicated to mitigate skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    expand_ranges,
    run_offsets,
    splitmix64,
    combine_chunks,
)
from sunledger.llm.common.frames import bounded_sample
from sunledger.llm.common.vectors import to_matrix, rescale_rows, normalize_rows
from sunledger.llm.search.index import TreeIndex, filter_valid_embeddings
from sunledger.llm.search.kmeans_tree import KMeansTree
from sunledger.session import checkpoint_to_shared_folder

_QUERIES_PER_SHARD_ROW = 4
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
# Well above the rounding error between a matrix product and the exact cosine similarity.
_SCORE_TOLERANCE = 1e-9
_RESULT_SCHEMA = "query long, query_id long, vec_id long, leaf int, score double"


def find_nearest_neighbours(
    index: TreeIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    calibration_queries: int = 256,
    shard_rows: int = 4096,
) -> DataFrame:
    """Find the approximate `k` nearest indexed rows for each `(vec_id, embedding)` query, excluding its own id.

    Returns `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id` and the exact cosine similarity as
    `score`. Each row also includes the `leaf_visits` needed to reach `target_recall`, and the `calibrated_recall`
    measured at that setting.

    A query visits additional leaves until it has seen more than `k` rows; if there are fewer candidates, all are
    returned. Queries are validated in the same way as indexed rows, and are not deduplicated. The result is empty if
    the index is empty or there are no queries.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    index = index.contenders(k)
    valid_queries = checkpoint_to_shared_folder(
        filter_valid_embeddings(queries).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    width = max(
        valid_queries.agg(F.max(F.size("embedding"))).first()[0] or 1,
        index.tree.centres.shape[1],
    )
    sample_queries = bounded_sample(
        valid_queries, calibration_queries, "vec_id", "embedding"
    ).toArrow()
    leaf_visits, calibrated_recall = _calibrate_leaf_visits(
        index, sample_queries, width, k, target_recall
    )

    routed_df = checkpoint_to_shared_folder(
        _queries_by_shard(index, valid_queries, width, leaf_visits, k, shard_rows)
    )
    salted_df = _salt_shards(
        _candidates_by_shard(index, shard_rows),
        routed_df,
        _QUERIES_PER_SHARD_ROW * shard_rows,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard's candidates sort first and are buffered; its queries are unbounded in number, so they are streamed.
        current_shard, candidates = None, []
        for batch in batches:
            shards = batch["shard"].to_numpy()
            is_query = np.asarray(batch["leaves"].is_valid())
            for start, end in pairwise(run_offsets(shards, is_query)):
                if shards[start] != current_shard:
                    current_shard, candidates = shards[start], []
                if not is_query[start]:
                    candidates.append(batch[start:end])
                elif candidates:
                    yield from _top_k_candidates(
                        batch[start:end], pa.concat_batches(candidates), width, k
                    )

    sorted_df = salted_df.repartition("shard").sortWithinPartitions(
        "shard", F.col("leaves").isNotNull()
    )
    top_k_df = _rank_top_k(
        sorted_df.mapInArrow(search_partition, _RESULT_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")
    return top_k_df.withColumns(
        {
            "leaf_visits": F.lit(leaf_visits),
            "calibrated_recall": F.lit(calibrated_recall),
        }
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scored_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _calibrate_leaf_visits(
    index: TreeIndex, sample_queries: pa.Table, width: int, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the leaf visits at which sample recall minus its standard error meets the target, and that recall."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(sample_queries, batch, width, k)

    ground_truth = (
        _rank_top_k(index.rows.mapInArrow(brute_force_search, _RESULT_SCHEMA), k)
        .select("query", "leaf")
        .toArrow()
    )
    query_rows = ground_truth["query"].to_numpy()
    true_leaves = ground_truth["leaf"].to_numpy()
    vectors = dict(
        zip(
            sample_queries["row"].to_pylist(),
            _prepare_query_vectors(index.tree, sample_queries, width),
        )
    )
    visit_ranks = [
        _leaf_visit_ranks(index.tree, vectors[row], true_leaves[query_rows == row])
        for row in np.unique(query_rows)
    ]
    leaf_visits = 1
    while True:
        recalls = np.array(
            [np.mean(ranks <= leaf_visits) for ranks in visit_ranks] or [1.0]
        )
        if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= target_recall:
            return leaf_visits, float(recalls.mean())
        leaf_visits = math.ceil(1.1 * leaf_visits)


def _leaf_visit_ranks(
    tree: KMeansTree, query: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return the 1-based position of each given leaf in the query's visit order."""
    ranks = np.zeros(len(leaves), np.int64)
    target_leaves = set(leaves.tolist())
    for rank, leaf in enumerate(tree.best_bins(query), 1):
        if leaf in target_leaves:
            ranks[leaves == leaf] = rank
            if ranks.all():
                break
    return ranks


def _prepare_query_vectors(
    tree: KMeansTree, queries: pa.RecordBatch | pa.Table, width: int
) -> np.ndarray:
    return normalize_rows(to_matrix(queries["embedding"], width))[
        :, : tree.centres.shape[1]
    ]


def _candidates_by_shard(index: TreeIndex, shard_rows: int) -> DataFrame:
    """Assign each indexed row a `shard` by range-partitioning on its leaf's offset plus a hashed position within it."""
    leaf_sizes = index.leaf_sizes
    leaf_offsets = sizes_to_offsets(index.leaf_sizes)

    def assign_shard(leaves: pa.Array, row_ids: pa.Array) -> pa.Array:
        leaves = leaves.to_numpy()
        hashes = splitmix64(row_ids.to_numpy()).view(np.int64)
        return pa.array(
            (leaf_offsets[leaves] + hashes % leaf_sizes[leaves]) // shard_rows
        )

    return index.rows.withColumn(
        "shard", F.arrow_udf(assign_shard, "long")("leaf", "row")
    )


def _queries_by_shard(
    index: TreeIndex,
    queries: DataFrame,
    width: int,
    leaf_visits: int,
    k: int,
    shard_rows: int,
) -> DataFrame:
    """Return one row per query and `shard` it must search, with the `leaves` to search in that shard."""
    tree = index.tree
    leaf_sizes = index.leaf_sizes.tolist()
    leaf_offsets = sizes_to_offsets(index.leaf_sizes)

    def select_leaves(vector: np.ndarray) -> np.ndarray:
        leaves, num_candidates = [], 0
        for leaf in filter(leaf_sizes.__getitem__, tree.best_bins(vector)):
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
            if len(leaves) >= leaf_visits and num_candidates > k:
                break
        return np.sort(np.array(leaves, np.int32))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(offset, _QUERY_BATCH_SIZE)
                leaf_lists = pa.array(
                    [
                        select_leaves(vector)
                        for vector in _prepare_query_vectors(tree, query_batch, width)
                    ]
                )
                leaves = leaf_lists.flatten().to_numpy()
                first_shards = leaf_offsets[leaves] // shard_rows
                shard_counts = (
                    (leaf_offsets[leaves + 1] - 1) // shard_rows - first_shards + 1
                )
                query_idx = np.repeat(
                    leaf_lists.value_parent_indices().to_numpy(), shard_counts
                )
                shards = expand_ranges(first_shards, shard_counts)
                group_offsets = run_offsets(query_idx, shards)
                routed = query_batch.take(query_idx[group_offsets[:-1]]).append_column(
                    "shard", pa.array(shards[group_offsets[:-1]])
                )
                yield routed.append_column(
                    "leaves",
                    pa.ListArray.from_arrays(
                        group_offsets, np.repeat(leaves, shard_counts)
                    ),
                )

    vector_type = queries.schema["embedding"].dataType.simpleString()
    return queries.mapInArrow(
        route_queries,
        f"vec_id long, embedding {vector_type}, row long, shard long, leaves array<int>",
    )


def _salt_shards(
    candidates: DataFrame, queries: DataFrame, queries_per_salt: int
) -> DataFrame:
    """Union candidates and queries under a salted shard key, replicating the candidates for each salt value."""
    salt_counts = queries.groupBy("shard").agg(
        F.ceil(F.count("*") / queries_per_salt).alias("lanes")
    )
    replicated_candidates = candidates.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted_queries = queries.join(salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("row"), "lanes")
    )
    combined_df = replicated_candidates.unionByName(
        salted_queries, allowMissingColumns=True
    )
    return combined_df.withColumn(
        "shard", F.shiftleft("lane", 40) + F.col("shard")
    ).drop("lane", "lanes")


def _top_k_candidates(
    queries: pa.RecordBatch | pa.Table, candidates: pa.RecordBatch, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates, restricted to its `leaves` if that column is present."""
    candidates = candidates.sort_by("leaf")
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = rescale_rows(to_matrix(candidates["embedding"], width))
    unit_vectors = normalize_rows(vectors)
    for offset in range(0, len(queries) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = rescale_rows(to_matrix(batch["embedding"], width))
        if "leaves" in batch.column_names:
            approx_scores = _score_visited_leaves(
                normalize_rows(query_vectors),
                combine_chunks(batch["leaves"]),
                unit_vectors,
                leaves,
            )
        else:
            approx_scores = normalize_rows(query_vectors) @ unit_vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids)), None
        ]
        query_idx, candidate_idx = np.nonzero(
            approx_scores >= kth_scores.clip(-1) - _SCORE_TOLERANCE
        )

        scores = _paired_cosines(query_vectors, query_idx, vectors, candidate_idx)
        order = np.lexsort([ids[candidate_idx], -scores, query_idx])
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        columns = [
            batch["row"].to_numpy()[query_idx],
            query_ids[query_idx],
            ids[candidate_idx],
            leaves[candidate_idx],
            scores[top_k],
        ]
        yield pa.record_batch(columns, ["query", "query_id", "vec_id", "leaf", "score"])


def _score_visited_leaves(
    queries: np.ndarray,
    leaf_lists: pa.Array,
    unit_vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return each query's cosine similarity to the rows in the leaves it visits, and -inf for all other rows."""
    scores = np.full((len(queries), len(unit_vectors)), -np.inf)
    visited_leaves = leaf_lists.flatten().to_numpy()
    leaf_order = visited_leaves.argsort()
    visited_leaves = visited_leaves[leaf_order]
    query_idx = leaf_lists.value_parent_indices().to_numpy()[leaf_order]
    for start, end in pairwise(run_offsets(visited_leaves)):
        rows = slice(
            *leaves.searchsorted([visited_leaves[start], visited_leaves[start] + 1])
        )
        scores[query_idx[start:end], rows] = (
            queries[query_idx[start:end]] @ unit_vectors[rows].T
        )
    return scores


def _paired_cosines(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarity per pair. Unlike a matrix product, this scores equal vectors equally at any index."""
    scores = np.empty(len(vector_idx))
    for start in range(0, len(vector_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        left = queries[query_idx[chunk]]
        right = vectors[vector_idx[chunk]]
        scores[chunk] = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
    return scores
