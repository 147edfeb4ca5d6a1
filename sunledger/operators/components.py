"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
Each step is a per-node minimum and a join, so no node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import checkpoint_to_shared_folder


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, the smallest node in its component.

    Root nodes and isolated nodes have no row in the result.
    """
    src_col, dst_col = edges_df.columns
    links_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links_df = checkpoint_to_shared_folder(links_df.filter("node != root").distinct())
    while not _has_converged(links_df):
        links_df = checkpoint_to_shared_folder(_small_star(_large_star(links_df)))
    return links_df


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether the links form disjoint stars, where a node that has a root appears in no other link."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("min(side) = 0 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _get_min_roots(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Repoint each link to its root's smallest neighbour, if that is smaller than the root."""
    next_roots_df = _get_min_roots(links_df).withColumnRenamed("node", "root")
    return links_df.join(next_roots_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    with_min_root_df = links_df.join(_get_min_roots(links_df), "node")
    return with_min_root_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
