"""Shuffle partition sizing by row count, so that more data produces more tasks rather than larger ones."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 250_000

_MIN_ROWS_PER_CORE = 10_000


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of partitions needed to sort or hash `num_rows` rows in memory.

    Adaptive query execution uses compressed bytes, a small fraction of the in-memory size, and never raises
    the session's shuffle partition count for a window or an aggregation.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_CORE
    )
    return max(1, usable_cores, math.ceil(num_rows / ROWS_PER_TASK))
