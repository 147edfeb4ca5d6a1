"""Skew-resistant window operations for time series that are too large for one task.

A window partitioned only by key would sort all of a hot key's rows in one task. Instead, each series is split
into time slices. Windows run within each slice, and only one or two rows per slice are shuffled by key
to propagate results across slice boundaries. The output is the same as with one window per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
)
from sunledger.operators.latest import deduplicate_by_time
from sunledger.operators.sizing import estimate_num_partitions

CombineFn = Callable[[str], Column]


def with_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], slice_s: int = DAY
) -> DataFrame:
    """Add `previous`, a struct of `time` and `columns` from the key's preceding row (null for its first row).

    `df` must have at most one row per key and `time`.
    """
    row_struct = F.struct("time", *columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("time")
    sliced_df = df.withColumn("_slice", period_start(slice_s)).withColumns(
        {
            "_before": F.lag(row_struct).over(slice_window),
            "_is_last": F.lead("time").over(slice_window).isNull(),
        }
    )
    is_first = F.col("_before").isNull()
    first_rows_df = (
        sliced_df.filter(is_first | F.col("_is_last"))
        .withColumn(
            "previous",
            F.lag(row_struct).over(Window.partitionBy(*keys).orderBy("time")),
        )
        .filter(is_first)
    )
    remaining_df = sliced_df.filter(~is_first).withColumn("previous", F.col("_before"))
    return remaining_df.unionByName(first_rows_df).drop("_slice", "_before", "_is_last")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    then_by: Sequence[str] = (),
    slice_s: int = DAY,
) -> DataFrame:
    """Add `output_col`, a 1-based row number per key ordered by `time` and `then_by`. Keys and times must be non-null."""
    sliced_df = df.withColumn("_slice", period_start(slice_s))
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("time", *then_by)
    return (
        sliced_df.join(offsets_df, [*keys, "_slice"])
        .withColumn(output_col, F.col("_offset") + F.row_number().over(slice_window))
        .drop("_slice", "_offset")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    totals: Mapping[str, tuple[CombineFn, Column]] | None = None,
    max_gap_s: int | None = None,
    keep: Column | None = None,
    slice_s: int = DAY,
    greatest_in: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal `state_cols` (gaps and islands).

    Args:
        df: Must have at most one row per key and `time`, unless `greatest_in` is given.
        totals: Extra output columns, each mapped to an aggregate function and its input. The function must
            be able to merge its own partial results, like `min`, `max` and `sum`.
        max_gap_s: A gap longer than this between consecutive rows also ends a run.
        keep: Predicate for the runs to return. Most other runs are dropped before the second shuffle.
        greatest_in: Deduplicate by key and time first, within the same shuffle, keeping the greatest row by
            these columns. They must include every column that `state_cols` and `totals` read.
        size: Row count or an upper bound, used to choose the number of partitions. Defaults to `df.count()`.

    Returns:
        The key, state and total columns; `started_at` and `ended_at`, the times of the run's first and last rows;
        `followed_at`, the time of the key's next row, if any; and `points`, the run's row count.
    """
    totals = {"points": (F.sum, F.lit(1)), **(totals or {})}
    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()]
    partition_cols = [*keys, "_slice"]
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() if size is None else size
    )
    sliced_df = df.withColumn("_slice", period_start(slice_s)).repartition(
        num_partitions, *partition_cols
    )
    if greatest_in:
        sliced_df = deduplicate_by_time(sliced_df, partition_cols, greatest_in)
    single_row_runs_df = sliced_df.select(
        *partition_cols,
        *state_cols,
        F.col("time").alias("started_at"),
        F.col("time").alias("ended_at"),
        F.lit(None).cast("timestamp").alias("followed_at"),
        *(value.alias(name) for name, (_, value) in totals.items()),
    )
    partial_runs_df = _merge_partial_runs(
        single_row_runs_df, partition_cols, state_cols, agg_exprs, max_gap_s
    )
    is_boundary = (F.col("_run") == 1) | F.col("followed_at").isNull()
    keep = F.lit(True) if keep is None else keep
    # Null out `_slice` on boundary runs so they merge per key. Interior runs are complete and pass through.
    regrouped_df = partial_runs_df.filter(is_boundary | keep).withColumn(
        "_slice", F.when(~is_boundary, F.col("_slice"))
    )
    runs_df = _merge_partial_runs(
        regrouped_df.repartition(num_partitions, *partition_cols),
        partition_cols,
        state_cols,
        agg_exprs,
        max_gap_s,
    )
    return runs_df.filter(keep).drop("_slice", "_run")


def _merge_partial_runs(
    partial_runs_df: DataFrame,
    partition_cols: Sequence[str],
    state_cols: Sequence[str],
    agg_exprs: list[Column],
    max_gap_s: int | None,
) -> DataFrame:
    """Merge adjacent partial runs. A run with `followed_at` already set is closed and is not extended."""
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    open_state = F.when(F.col("followed_at").isNull(), F.struct(*state_cols))
    continues_run = F.lag(open_state).over(window).eqNullSafe(F.struct(*state_cols))
    if max_gap_s is not None:
        continues_run &= (
            micros_between(F.lag("ended_at").over(window), "started_at")
            <= max_gap_s * MICROS_PER_SECOND
        )
    flagged_df = partial_runs_df.withColumns(
        {
            "_starts": ~continues_run,
            "_next": F.coalesce("followed_at", F.lead("started_at").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("_run", F.count_if("_starts").over(cumulative_window))
        .groupBy(*partition_cols, "_run", *state_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max_by("_next", "started_at").alias("followed_at"),
            *agg_exprs,
        )
    )
