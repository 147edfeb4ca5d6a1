"""Test approximate nearest neighbour search against an exhaustive search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.common.vectors import normalize_rows
from sunledger.llm.search.index import build_index
from sunledger.llm.search.kmeans_tree import KMeansTree
from sunledger.llm.search.neighbours import find_nearest_neighbours
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.support import make_df, read_rows, collect_sorted_values


def make_embeddings_df(spark, vectors):
    return make_df(
        spark,
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
        EMBEDDINGS_SCHEMA,
    )


def validate_and_compute_recall(result_df, vectors):
    """Check scores, ordering and ranks, then return recall@5."""
    unit_vectors = normalize_rows(np.array(vectors, float))
    neighbours_by_query = defaultdict(list)
    hits = []
    for query_id, *neighbour in collect_sorted_values(
        result_df, "query_id", "rank", "vec_id", "score"
    ):
        neighbours_by_query[query_id].append(neighbour)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 50))
    for query_id, neighbours in neighbours_by_query.items():
        ranks, ids, scores = map(list, zip(*neighbours))
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert ranks == [1, 2, 3, 4, 5] and query_id not in ids
        assert scores == pytest.approx(cosines[ids], abs=1e-12)
        assert ids == [vec_id for _, vec_id in sorted(zip(np.negative(scores), ids))]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ][:5]
        hits += [vec_id in ids for vec_id in expected_ids]
    return np.mean(hits)


def test_clustered_vectors_need_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = (
        centres[rng.integers(60, size=6000)] + rng.normal(size=(6000, 16)) / 3
    ).tolist()
    df = make_embeddings_df(spark, vectors)
    index = build_index(with_conflicting_columns(df), fit_rows=3000, leaf_rows=24)
    result_df = find_nearest_neighbours(
        index,
        with_conflicting_columns(df.filter("vec_id % 50 = 0")),
        calibration_queries=60,
        shard_rows=500,
    )
    assert index.leaf_sizes.sum() == 6000
    assert validate_and_compute_recall(result_df, vectors) >= 0.9
    assert result_df.first().leaf_visits < np.count_nonzero(index.leaf_sizes) / 10


def test_meets_recall_target_on_unclustered_vectors_with_duplicates(spark):
    vectors = np.random.default_rng(2).normal(size=(4500, 32))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors.tolist())
    index = build_index(df)
    result_df = find_nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), shard_rows=200
    ).cache()
    assert index.contenders(5).leaf_sizes.sum() == 3000 + 6
    assert validate_and_compute_recall(result_df, vectors) >= 0.9
    assert collect_sorted_values(result_df.filter("query_id = 150"), "vec_id") == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_tree_expands_beyond_base_tree_within_size_limit(spark):
    vectors = np.random.default_rng(4).normal(size=(9000, 4))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors.tolist())
    options = {"fit_rows": 300, "leaf_rows": 12, "fit_share": 0.5}
    base_index = build_index(df, **options | {"fit_share": 0})
    expanded_index = build_index(with_conflicting_columns(df), **options)
    assert expanded_index.leaf_sizes.sum() == 9000 and len(
        expanded_index.tree.centres
    ) > 8 * len(base_index.tree.centres)
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(expanded_index, df.filter("vec_id % 50 = 0")),
            vectors,
        )
        >= 0.9
    )
    assert np.array_equal(
        build_index(df, **options).tree.centres, expanded_index.tree.centres
    )
    assert (
        base_index.tree.centres.nbytes
        < build_index(df, **options, max_tree_bytes=9000).tree.centres.nbytes
        <= 9000
    )


def test_results_are_independent_of_shard_size(spark):
    df = make_embeddings_df(
        spark, np.random.default_rng(3).normal(size=(300, 4)).tolist()
    )
    index = build_index(df)
    unsharded_df, sharded_df = (
        find_nearest_neighbours(index, df, shard_rows=size) for size in (4096, 7)
    )
    assert collect_sorted_values(
        unsharded_df, *unsharded_df.columns
    ) == collect_sorted_values(sharded_df, *sharded_df.columns)


def test_report_meets_recall_target(spark, sample):
    vectors = [
        row["embedding"]
        for row in sorted(
            read_rows(sample, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, sample), vectors
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1.0, 0.0],
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [-1e300],
        [0.0, 1e-300],
    ]
    df = make_embeddings_df(spark, vectors)
    df = df.union(df.filter("vec_id = 8")).union(
        make_df(spark, [{"embedding": [1.0, 0.0]}], EMBEDDINGS_SCHEMA)
    )
    result_df = find_nearest_neighbours(build_index(df), df.filter("vec_id < 7"))
    assert collect_sorted_values(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 8, 0),
        (0, 2, 8, 0),
        (0, 3, 7, -1),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    non_empty_df = make_embeddings_df(spark, [[1.0, 2.0], [2.0, 1.0]])
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), non_empty_df).collect() == []
    assert find_nearest_neighbours(build_index(non_empty_df), empty_df).collect() == []


def test_best_bin_first_search_visits_every_leaf_once():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(900, 5)))
    tree = KMeansTree.fit(vectors, branching=4, leaf_rows=20)
    leaves, sizes = np.unique(tree.leaves_of(vectors), return_counts=True)
    assert sorted(tree.best_bins(vectors[0])) == leaves.tolist() and sizes.max() <= 20


def test_merged_tree_leaf_assignments_match_base_tree_and_subtrees():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(900, 5)))
    base_tree = KMeansTree.fit(vectors, branching=4, leaf_rows=200)
    base_leaves = base_tree.leaves_of(vectors)
    subtree_leaves = np.zeros(900, int)
    subtrees = {}
    for leaf, leaf_rows in zip(np.unique(base_leaves), (10, 900, 30)):
        subtrees[leaf] = KMeansTree.fit(vectors[base_leaves == leaf], 3, leaf_rows)
        subtree_leaves[base_leaves == leaf] = subtrees[leaf].leaves_of(
            vectors[base_leaves == leaf]
        )
    tree = base_tree.grafted(subtrees)
    leaves = tree.leaves_of(vectors)
    assert (
        len(set(leaves))
        == len(set(zip(base_leaves, subtree_leaves)))
        == len(set(zip(base_leaves, subtree_leaves, leaves)))
    )
    assert sorted(tree.best_bins(vectors[0])) == np.unique(leaves).tolist()
