"""As-of join: match each row to the latest observation for its key at or before the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
)
from sunledger.operators.latest import deduplicate_by_time, sorted_aggregate
from sunledger.session import checkpoint_to_shared_folder

ROWS_PER_TASK = 200_000

# Broadcast the list of skewed slices up to this many rows. Larger lists use a shuffle join.
_MAX_BROADCAST_SLICES = 100_000


def asof_join(
    df: DataFrame,
    observations_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output_col: str,
    slice_seconds: int = DAY,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `output_col`, a struct of the latest observation's `time` and `columns`, or null if there is none yet.

    Ties on time are broken by the greatest values in `columns`. To avoid a range join, both sides are unioned
    and sorted within each key and time slice, and each slice is seeded with the last preceding observation,
    however old. A slice with many observations is split into shorter sub-slices (`_part`). A slice with many
    rows, which may all share one timestamp, is salted (`_lane`), with the observations replicated per salt.
    """
    slice_keys = [*keys, "_slice"]
    left_df = df.withColumns(
        {"_slice": period_start(slice_seconds), "_is_row": F.lit(True)}
    )
    right_df = observations_df.select(
        *keys,
        "time",
        period_start(slice_seconds).alias("_slice"),
        F.struct("time", *columns).alias(output_col),
    )
    right_stats_df = sorted_aggregate(
        right_df,
        slice_keys,
        F.count("*").alias("_observations"),
        F.max(output_col).alias(output_col),
    )
    slices_df = checkpoint_to_shared_folder(
        left_df.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"))
        .join(right_stats_df, slice_keys, "full")
    )
    skewed_slices_df = _find_skewed_slices(slices_df, slice_keys, rows_per_task)
    num_parts, num_salts = (
        F.coalesce(count_col, F.lit(1)) for count_col in ("_parts", "_lanes")
    )
    part_index = F.floor(
        micros_between("_slice", "time")
        / (slice_seconds * MICROS_PER_SECOND)
        * num_parts
    )

    # Salting on the partition ID spreads out duplicate rows and, unlike a random number, is stable across retries.
    salt = F.pmod(F.hash("time", F.spark_partition_id()), num_salts)
    salted_df = left_df.join(skewed_slices_df, slice_keys, "left").withColumns(
        {"_part": part_index, "_lane": salt}
    )

    # Only skewed slices need an extra shuffle to deduplicate observations. Elsewhere the window sort breaks ties.
    skewed_right_df = deduplicate_by_time(
        right_df.join(skewed_slices_df, slice_keys).withColumn("_part", part_index),
        [*slice_keys, "_part"],
        [output_col],
    )
    required_parts_df = (
        slices_df.dropna(subset="_rows")
        .join(skewed_slices_df, slice_keys, "left")
        .select(*slice_keys, _explode_range(num_parts, "_part"))
    )
    replicated_df = (
        right_df.join(skewed_slices_df, slice_keys, "left_anti")
        .withColumn("_part", F.lit(0))
        .unionByName(skewed_right_df)
        .unionByName(
            _get_carry_forward_observations(
                required_parts_df, slices_df, skewed_right_df, keys, output_col
            )
        )
        .join(skewed_slices_df, slice_keys, "left")
        .select("*", _explode_range(num_salts, "_lane"))
    )
    forward_fill_window = (
        Window.partitionBy(*slice_keys, "_part", "_lane")
        .orderBy("time", F.asc_nulls_first("_is_row"), output_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter("_is_row")
        .select(*df.columns, output_col)
    )


def _explode_range(count: Column, output_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1)).alias(output_col)


def _find_skewed_slices(
    slices_df: DataFrame, slice_keys: list[str], rows_per_task: int
) -> DataFrame:
    """Return slices too large for one task, with their number of sub-slices (`_parts`) and salts (`_lanes`)."""
    slice_size = F.greatest("_rows", "_observations")
    num_row_tasks, num_parts = (
        F.ceil(F.coalesce(count_col, F.lit(1)) / rows_per_task)
        for count_col in ("_rows", "_observations")
    )
    skewed_slices_df = slices_df.filter(slice_size > rows_per_task).select(
        *slice_keys,
        num_parts.alias("_parts"),
        F.ceil(num_row_tasks / num_parts).alias("_lanes"),
    )
    if not (num_skewed := skewed_slices_df.count()):
        # limit(0) tells the optimizer the relation is empty, so it eliminates all joins with it.
        return skewed_slices_df.limit(0)
    return (
        F.broadcast(skewed_slices_df)
        if num_skewed <= _MAX_BROADCAST_SLICES
        else skewed_slices_df
    )


def _get_carry_forward_observations(
    required_parts_df: DataFrame,
    slices_df: DataFrame,
    skewed_right_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """For each required sub-slice, return the key's last observation from an earlier slice or sub-slice."""
    part_keys = required_parts_df.columns
    last_per_part_df = skewed_right_df.groupBy(*part_keys).agg(
        F.max(output_col).alias(output_col)
    )
    last_per_slice_df = slices_df.dropna(subset=output_col).select(
        *keys, "_slice", output_col
    )
    forward_fill_window = Window.partitionBy(*keys).orderBy(
        "_slice", F.asc_nulls_last("_part"), F.asc_nulls_first(output_col)
    )
    return (
        last_per_part_df.unionByName(last_per_slice_df, allowMissingColumns=True)
        .unionByName(required_parts_df, allowMissingColumns=True)
        .withColumn(
            "_carried", F.last(output_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter(F.col(output_col).isNull() & F.col("_carried").isNotNull())
        .select(*part_keys, "_carried.time", F.col("_carried").alias(output_col))
    )
