"""Global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import checkpoint_to_shared_folder


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a consecutive row number starting at 1 and ordered by `order_by`.

    Rows are range-partitioned, and each partition is offset by the row count of those before it. Range boundaries
    are sampled, so the sorted data is checkpointed to ensure the counts and the result use the same partitions.
    """
    sorted_df = checkpoint_to_shared_folder(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"_serial + array({offsets_sql})[_range]")
    ).drop("_range", "_serial")
