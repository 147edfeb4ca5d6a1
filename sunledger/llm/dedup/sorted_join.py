"""The distributed stage of a similarity self-join over sorted rows.

Rows are numbered in an order that keeps similar rows close, then split into fixed-size blocks, so a skewed group
simply spans more blocks. Ranges of blocks form a tree whose nodes summarize the rows below them. The join traverses
that tree top-down and prunes every node pair whose summaries rule out a match. Only the remaining block pairs are
compared in tasks, each of which emits a spanning forest of its matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.frames import skew_aware_left_join
from sunledger.operators.components import find_connected_components
from sunledger.session import checkpoint_to_shared_folder

_FAN_OUT_BITS = 4


@dataclass(frozen=True)
class BlockSummary:
    """Aggregates that summarize a range of rows, and a predicate for whether two ranges may contain a match.

    Each field is an aggregate function and its input column. The function must also be able to merge its own
    partial results.
    """

    fields: Mapping[str, tuple[Callable[[Column], Column], Column]]
    may_link: Callable[[Column, Column], Column]


class UnionFind:
    """Vectorized union-find over the rows of one task."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of rows. Afterwards `roots` maps each row to the minimum index in its set."""
        roots = self.roots
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents


def join_blocks(
    rows: DataFrame,
    summary: BlockSummary,
    compare: Callable[[pa.Table, slice, slice], pa.Table],
    output_schema: str,
    block_rows: int,
) -> DataFrame:
    """Run `compare` on every pair of blocks that may contain a match between rows of the same `group`.

    `rows` must have a 1-based `position`, ordered by `group` first. `compare` receives a pair's rows in that order
    and one slice per block; the slices are equal when a block is compared with itself.
    """
    rows = rows.withColumn("block", F.expr(f"(position - 1) div {block_rows}"))
    pair_blocks = _candidate_block_pairs(rows, summary).withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )
    pair_rows = rows.join(pair_blocks, "block").filter(
        F.col("group").between(F.col("first_group"), F.col("last_group"))
    )

    def compare_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        left_block = table["one"][0].as_py()
        right_block = table["other"][0].as_py()
        left_size = int((table["block"].to_numpy() == left_block).sum())
        return compare(
            table,
            slice(0, left_size),
            slice(0 if left_block == right_block else left_size, len(table)),
        )

    return (
        pair_rows.drop("first_group", "last_group")
        .groupBy("one", "other")
        .applyInArrow(compare_pair, output_schema)
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum `node` (`root`) and minimum `first_id` (`component_id`) of each node's connected component."""
    nodes_with_roots = nodes.join(find_connected_components(edges), "node", "left")
    members = checkpoint_to_shared_folder(
        nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("uses")
    )
    labeled = skew_aware_left_join(
        members,
        checkpoint_to_shared_folder(components.filter("uses > 1")),
        "root",
        F.col("node"),
    )
    return labeled.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _candidate_block_pairs(rows: DataFrame, summary: BlockSummary) -> DataFrame:
    """Return the block pairs (`one` <= `other`) that cannot be pruned, with their overlapping range of groups."""
    fields = {
        "first_group": (F.min, F.col("group")),
        "last_group": (F.max, F.col("group")),
        **summary.fields,
    }
    blocks = checkpoint_to_shared_folder(
        rows.groupBy("block").agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in fields.items())
        )
    )
    merged_summary = F.struct(
        *(agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in fields.items())
    )

    def explode_children(parent_col: str) -> Column:
        first_child = F.shiftleft(parent_col, _FAN_OUT_BITS)
        return F.explode(
            F.sequence(first_child, first_child + (1 << _FAN_OUT_BITS) - 1)
        )

    pairs = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS one", "id AS other"
    )
    for shift in reversed(
        range(0, max(blocks.count() - 1, 1).bit_length(), _FAN_OUT_BITS)
    ):
        nodes = blocks.groupBy(F.shiftright("block", shift)).agg(merged_summary)
        pairs = (
            pairs.withColumn("one", explode_children("one"))
            .join(nodes.toDF("one", "a"), "one")
            .withColumn("other", explode_children("other"))
            .filter("one <= other")
            .join(nodes.toDF("other", "b"), "other")
            .filter(summary.may_link(F.col("a"), F.col("b")))
            .select(
                "one",
                "other",
                F.greatest("a.first_group", "b.first_group").alias("first_group"),
                F.least("a.last_group", "b.last_group").alias("last_group"),
            )
            .filter("first_group <= last_group")
        )
    return pairs
