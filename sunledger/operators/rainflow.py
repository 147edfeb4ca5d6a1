"""Rainflow cycle counting using the four-point method.

A cycle that closes within a segment of a series does so regardless of the surrounding data. Time slices
are therefore counted in parallel, and only their residues (the few unclosed turning points) are
concatenated per key and counted in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import DAY, period_start
from sunledger.session import shipped


def half_cycles(
    df: DataFrame, keys: Sequence[str], level: Column, slice_s: int = DAY
) -> DataFrame:
    """Count `half_cycles` per key and `depth` in the integer series `level`. A full cycle counts as two.

    `df` must have at most one row per key and `time`.
    """

    @F.pandas_udf("closed array<long>, residue array<long>")
    @shipped
    def extract_cycles_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [extract_closed_cycles(levels) for levels in series],
            columns=["closed", "residue"],
        )

    # Each slice emits one row per closed cycle, plus a null-depth row holding its residue.
    slice_rows_sql = """array_append(
        transform(found.closed, depth -> struct(depth, CAST(NULL AS ARRAY<LONG>) AS residue)),
        struct(CAST(NULL AS LONG) AS depth, found.residue)
    )"""
    key_rows_sql = """concat(
        array(struct(depth, 2 * cycles AS halves)),
        transform(found.closed, closed -> struct(closed AS depth, 2L AS halves)),
        transform(found.residue, (turn, i) -> struct(abs(turn - get(found.residue, i + 1)) AS depth, 1L AS halves))
    )"""
    residue = F.when(F.col("depth").isNull(), F.struct("slice", "residue"))
    return (
        _find_turning_points(df, keys, level, slice_s)
        .groupBy(*keys, "slice")
        .agg(F.sort_array(F.collect_list(F.struct("time", "level"))).alias("points"))
        .withColumn("found", extract_cycles_udf("points.level"))
        .select(*keys, "slice", F.inline(F.expr(slice_rows_sql)))
        .groupBy(*keys, "depth")
        .agg(
            F.count("*").alias("cycles"),
            F.sort_array(F.collect_list(residue)).alias("slices"),
        )
        .withColumn("found", extract_cycles_udf(F.flatten("slices.residue")))
        .select(*keys, F.inline(F.expr(key_rows_sql)))
        .where(F.col("depth").isNotNull())
        .groupBy(*keys, "depth")
        .agg(F.sum("halves").alias("half_cycles"))
    )


def _find_turning_points(
    df: DataFrame, keys: Sequence[str], level: Column, slice_s: int
) -> DataFrame:
    """Within each slice, drop points that repeat the previous level or lie inside a monotonic run."""
    slice_window = Window.partitionBy(*keys, "slice").orderBy("time")
    current_level = F.col("level")
    prev_sign = F.signum(current_level - F.lag(current_level).over(slice_window))
    next_sign = F.signum(F.lead(current_level).over(slice_window) - current_level)
    sliced_df = df.select(
        *keys,
        "time",
        period_start(slice_s).alias("slice"),
        level.cast("long").alias("level"),
    )
    return sliced_df.withColumn(
        "passes", (prev_sign == 0) | (prev_sign == next_sign)
    ).where("passes IS NOT TRUE")


def extract_closed_cycles(levels: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the depths of the closed cycles in `levels` and the residual turning points."""
    closed_depths, turning_points = [], []
    for level in levels.tolist():
        if (
            len(turning_points) > 1
            and (turning_points[-1] - turning_points[-2]) * (level - turning_points[-1])
            >= 0
        ):
            turning_points[-1] = level
        elif not turning_points or level != turning_points[-1]:
            turning_points.append(level)
        while len(turning_points) > 3:
            before, start, end, after = turning_points[-4:]
            depth = abs(start - end)
            if depth > abs(before - start) or depth > abs(end - after):
                break
            closed_depths.append(depth)
            del turning_points[-3:-1]
    return closed_depths, turning_points
