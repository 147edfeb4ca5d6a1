"""Index embeddings by assigning them to the leaves of a k-means tree that scales with the table size.

The top-level tree is fitted on a bounded sample, so on its own its leaves would get larger as the table grows. To
avoid this, a larger sample is grouped by leaf, and Spark tasks fit a subtree for each leaf in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import run_offsets
from sunledger.llm.common.frames import (
    bounded_sample,
    content_hash,
    deterministic_uniform,
)
from sunledger.llm.common.vectors import (
    to_list_array,
    to_matrix,
    is_valid_vector,
    normalize_rows,
)
from sunledger.llm.search.kmeans_tree import KMeansTree
from sunledger.session import checkpoint_to_shared_folder

# K-means splits are unbalanced, so a tree has up to roughly this many nodes per `leaf_rows` training rows.
_NODES_PER_FULL_LEAF = 3
_NODE_SCHEMA = "leaf long, node long, first long, end long, centre array<double>"


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the indexed `rows`, each with its assigned `leaf`."""

    tree: KMeansTree
    rows: DataFrame

    @classmethod
    def of(cls, tree: KMeansTree, valid_df: DataFrame) -> TreeIndex:
        """Assign each row from `filter_valid_embeddings` to a leaf of `tree` and add a unique `row` id."""

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(
                    normalize_rows(to_matrix(vectors, tree.centres.shape[1]))
                )
            )

        index_columns = {
            "leaf": F.arrow_udf(assign_leaves, "int")("embedding"),
            "row": F.monotonically_increasing_id(),
        }
        return cls(
            tree, checkpoint_to_shared_folder(valid_df.withColumns(index_columns))
        )

    @cached_property
    def leaf_sizes(self) -> np.ndarray:
        """The number of rows assigned to each node."""
        sizes = np.zeros(len(self.tree.centres), np.int64)
        leaf_counts = self.rows.groupBy("leaf").count().toArrow()
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return sizes

    def contenders(self, k: int) -> TreeIndex:
        """Return an index with only the `k + 1` smallest ids per distinct vector; the rest cannot be in any top `k`.

        Spark also applies this rank limit before the shuffle, so no task receives all duplicates of a hot vector.
        """
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy(content_hash("embedding")).orderBy("vec_id")
        )
        return TreeIndex(
            self.tree,
            checkpoint_to_shared_folder(
                self.rows.withColumn("n", duplicate_rank)
                .filter(f"n <= {k + 1}")
                .drop("n")
            ),
        )


def build_index(
    embeddings: DataFrame,
    fit_rows: int = 50_000,
    branching: int = 16,
    leaf_rows: int = 48,
    fit_share: float = 0.1,
    max_tree_bytes: int = 64 << 20,
) -> TreeIndex:
    """Build a k-means tree index over rows of `(vec_id, embedding)`.

    Rows with a null id, or with a null, zero or non-finite vector, are dropped. Shorter vectors are treated as
    zero-padded. Duplicate rows remain separate candidates. Other columns are ignored.

    Args:
        fit_rows: Maximum number of training rows for the top-level tree, and the approximate maximum per subtree.
        branching: Maximum number of children per node.
        leaf_rows: Nodes with more sampled rows than this are split.
        fit_share: Fraction of all rows used to fit the subtrees, if that sample is larger than `fit_rows`.
        max_tree_bytes: Size limit for the centroids of the full tree, which is sent to every executor.
    """
    valid_df = filter_valid_embeddings(embeddings)
    row_count, dim = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    max_nodes = max_tree_bytes // (8 * dim)
    sample = bounded_sample(valid_df, fit_rows, "vec_id", "embedding").toArrow()
    tree = KMeansTree.fit(
        normalize_rows(to_matrix(sample["embedding"], dim)),
        branching,
        leaf_rows,
        max_nodes,
    )

    node_budget = max_nodes - len(tree.centres)
    subtree_sample_size = min(
        fit_share * row_count, node_budget / _NODES_PER_FULL_LEAF * leaf_rows
    )
    if subtree_sample_size > fit_rows:
        subtree_sample_df = valid_df.filter(
            deterministic_uniform("subtrees", "vec_id", "embedding")
            < subtree_sample_size / row_count
        ).distinct()
        tree = tree.grafted(
            _fit_subtrees(
                TreeIndex.of(tree, subtree_sample_df),
                fit_rows,
                branching,
                leaf_rows,
                node_budget,
            )
        )
    return TreeIndex.of(tree, valid_df)


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Select `(vec_id, embedding)` from rows with a non-null id and a finite, non-zero vector."""
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))


def _fit_subtrees(
    sample_index: TreeIndex,
    fit_rows: int,
    branching: int,
    leaf_rows: int,
    node_budget: int,
) -> dict[int, KMeansTree]:
    """Fit a subtree for each leaf with over `leaf_rows` sampled rows, allocating `node_budget` by row count."""
    leaf_sizes = sample_index.leaf_sizes
    dim = sample_index.tree.centres.shape[1]

    def fit_subtree(group: pa.Table) -> pa.Table:
        leaf = group["leaf"][0].as_py()
        vectors = normalize_rows(to_matrix(group.sort_by("draw")["embedding"], dim))
        tree = KMeansTree.fit(
            vectors,
            branching,
            leaf_rows,
            1 + node_budget * leaf_sizes[leaf] / leaf_sizes.sum(),
        )
        child_starts, child_ends = np.transpose(tree.children)
        key_columns = {
            "leaf": np.full(len(child_starts), leaf),
            "node": np.arange(len(child_starts)),
        }
        return pa.table(
            {
                **key_columns,
                "first": child_starts,
                "end": child_ends,
                "centre": to_list_array(tree.centres),
            }
        )

    def deserialize_tree(nodes: pa.Table) -> KMeansTree:
        children = zip(nodes["first"].to_pylist(), nodes["end"].to_pylist())
        return KMeansTree(to_matrix(nodes["centre"], dim), list(children))

    oversized_leaves_df = F.broadcast(
        sample_index.rows.groupBy("leaf").count().filter(F.col("count") > leaf_rows)
    )
    candidates_df = sample_index.rows.join(oversized_leaves_df, "leaf").withColumn(
        "draw", deterministic_uniform("leaf", "vec_id", "embedding")
    )
    downsampled_df = candidates_df.filter(
        F.col("draw") * F.col("count") < fit_rows
    ).select("leaf", "draw", "embedding")
    subtree_nodes = (
        downsampled_df.groupBy("leaf").applyInArrow(fit_subtree, _NODE_SCHEMA).toArrow()
    )
    subtree_nodes = subtree_nodes.sort_by(
        [("leaf", "ascending"), ("node", "ascending")]
    )
    leaf_ids = subtree_nodes["leaf"].to_numpy()
    return {
        int(leaf_ids[start]): deserialize_tree(subtree_nodes[start:end])
        for start, end in pairwise(run_offsets(leaf_ids))
    }
