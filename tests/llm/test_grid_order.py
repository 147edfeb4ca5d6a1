"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.dedup.grid_order import (
    find_candidate_intervals,
    find_embedding_duplicates,
)
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    with_conflicting_columns,
    min_component_ids,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_sorted_values


def brute_force_components(rows, threshold):
    def is_valid(row):
        vector = row["embedding"] or []
        return (
            row["label"] is not None
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    unit_vectors = np.zeros(
        (len(rows), max(len(row["embedding"] or []) for row in rows))
    )
    for unit_vector, row in zip(unit_vectors, rows):
        if is_valid(row):
            unit_vector[: len(row["embedding"])] = np.array(
                row["embedding"]
            ) / math.hypot(*row["embedding"])
    labels = np.array([row["label"] for row in rows])
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    ids = [row["vec_id"] for row in rows]
    return [
        {
            "vec_id": vec_id,
            "n_links": int(n_links),
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, n_links, component_id in zip(
            ids,
            adjacency.sum(axis=1),
            min_component_ids(ids, np.argwhere(adjacency).tolist()),
        )
    ]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 8)) * [4, 3, 2, 1, 1, 1, 1, 1]
    clustered = (
        centres[rng.integers(150, size=700)] + rng.normal(size=(700, 8)) * 0.45
    ).tolist()
    chain = [
        [math.cos(0.3 * step), 0, 0, 0, 0, 0, 0, math.sin(0.3 * step)]
        for step in range(10)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [math.inf, 1.0],
        [1.0],
        [1e300] * 8,
        [1e-300] * 8,
    ]
    labelled = [(v, n % 3) for n, v in enumerate(clustered)] + [
        (v, 7) for v in chain + edge_cases + edge_cases
    ]
    labelled += [(clustered[0], 0)] * 350 + [(clustered[0], None)] * 2
    rows = [
        {"vec_id": int(vec_id), "embedding": vector, "label": label}
        for vec_id, (vector, label) in zip(rng.permutation(len(labelled)), labelled)
    ]
    return rows + [
        rows[5],
        {**rows[6], "vec_id": None},
        {**rows[7], "vec_id": rows[8]["vec_id"]},
    ]


@pytest.mark.parametrize(("threshold", "block_rows"), [(0.93, 24), (0.98, 4096)])
def test_links_and_components_match_brute_force(spark, vectors, threshold, block_rows):
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, vectors, EMBEDDINGS_SCHEMA)),
        threshold,
        4,
        block_rows,
    )
    expected = brute_force_components(vectors, threshold)
    assert 50 < sum(row["kept"] for row in expected) < 700
    assert_same_rows(result_df, expected)


def test_pairs_near_threshold_are_compared_in_double_precision(spark):
    rng, rows = np.random.default_rng(1), []
    for label in range(40):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.93 + (1e-12 if label % 2 else -1e-12)
        for vector in (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal):
            rows.append(
                {"vec_id": len(rows), "embedding": vector.tolist(), "label": label}
            )
    result_df = find_embedding_duplicates(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), 0.93, block_rows=1
    )
    assert collect_sorted_values(result_df, "vec_id", "n_links") == [
        (row["vec_id"], row["label"] % 2) for row in rows
    ]


def test_candidate_intervals_prune_distant_pairs_and_cover_close_pairs():
    points = np.sort(np.random.default_rng(0).uniform(-1, 1, (4000, 1)), axis=0)
    compared = np.zeros((4000, 4000), bool)
    for rows, columns in find_candidate_intervals(
        points, np.zeros(4000), slice(0, 4000), slice(0, 4000), 0.05
    ):
        assert not compared[rows, columns].any()
        compared[rows, columns] = True
    assert compared[np.triu(np.abs(points - points.T) <= 0.05)].all()
    assert compared.mean() < 0.15


def test_report_matches_brute_force(spark, sample):
    assert_same_rows(
        queries.embedding_near_duplicates(spark, sample),
        brute_force_components(read_rows(sample, "embeddings"), 0.93),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
