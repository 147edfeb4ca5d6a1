"""k-means initialized from a given cluster assignment, which MLlib's estimator does not support.

Lloyd's algorithm never increases the sum of squared distances, so the result is at least as good as the
initial assignment. Results are deterministic. Each iteration is a single aggregation to k centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, list[float]]

# Round centroids to mask the effect of floating-point summation order. Points within the tolerance count as equal.
_DECIMAL_PLACES = 12
_SAME_POINT_TOLERANCE = 1e-18


def run_kmeans(
    df: DataFrame,
    vector_col: str,
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add `cluster`, from 0 to k - 1, and the `distance` from `vector_col` to that cluster's centroid.

    Args:
        df: Input rows. Scanned on every iteration, so checkpointing is recommended.
        initial_assignment: The initial cluster ID of each row.
        tolerance: Stop once at most this fraction of rows is closer to another centroid.
    """
    assignment = initial_assignment
    centroids, _ = _compute_centroids(df, vector_col, assignment, assignment)
    if not centroids:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        reseeded_centroids = _reseed_empty_clusters(df, vector_col, centroids, k)
        next_assignment = _nearest_centroid(vector_col, reseeded_centroids)["cluster"]
        next_centroids, reassigned_fraction = _compute_centroids(
            df, vector_col, next_assignment, assignment
        )
        if reassigned_fraction <= tolerance and len(reseeded_centroids) == len(
            centroids
        ):
            break
        assignment, centroids = next_assignment, next_centroids
    else:
        raise ArithmeticError(
            "k-means goes round in a circle; rounding keeps its clusters from settling"
        )
    squared_distances = [
        F.when(F.col("cluster") == cluster_id, _squared_distance(vector_col, centroid))
        for cluster_id, centroid in centroids.items()
    ]
    return df.withColumn("cluster", assignment.cast("int")).withColumn(
        "distance", F.sqrt(F.coalesce(*squared_distances))
    )


def _squared_distance(vector_col: str, centroid: list[float]) -> Column:
    centroid_sql = ", ".join(f"{value!r}D" for value in centroid)
    return F.expr(
        f"aggregate(zip_with({vector_col}, array({centroid_sql}), (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    )


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    candidates = [
        F.struct(
            _squared_distance(vector_col, centroid).alias("squared"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in sorted(centroids.items())
    ]
    return F.array_min(F.array(*candidates))


def _compute_centroids(
    df: DataFrame, vector_col: str, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids for `assignment` and the fraction of rows reassigned since `previous_assignment`."""
    axis_stats = (
        df.select(
            vector_col,
            assignment.alias("cluster"),
            previous_assignment.alias("earlier"),
        )
        .select("cluster", "earlier", F.posexplode(vector_col).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(
            F.avg("value").alias("mean"),
            F.count("*").alias("size"),
            F.expr("count_if(cluster != earlier) AS moved"),
        )
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(axis_stats):
        centroids.setdefault(row.cluster, []).append(round(row.mean, _DECIMAL_PLACES))
    return centroids, sum(row.moved for row in axis_stats) / max(
        1, sum(row.size for row in axis_stats)
    )


def _reseed_empty_clusters(
    df: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from any centroid, unless all points coincide with one."""
    reseeded_centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        squared_distance, farthest_point = df.select(
            F.max(
                F.struct(
                    _nearest_centroid(vector_col, reseeded_centroids)["squared"],
                    vector_col,
                )
            )
        ).first()[0]
        if squared_distance <= _SAME_POINT_TOLERANCE:
            break
        reseeded_centroids[cluster_id] = farthest_point
    return reseeded_centroids
