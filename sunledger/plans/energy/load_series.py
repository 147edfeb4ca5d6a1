"""Load resampling and load duration curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_ceiling,
    period_start,
    add_seconds,
)
from sunledger.functions.measures import MAX_BRIDGED_GAP_S
from sunledger.operators.latest import deduplicate_by_time
from sunledger.operators.sequence import with_previous
from sunledger.plans.rollups import build_site_series
from sunledger.sources.schemas import INVERTER_KEY

EXCEEDANCE_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def resampled_load(readings: DataFrame, step_s: int = 15 * MINUTE) -> DataFrame:
    """Resample each inverter's load to every multiple of `step_s` between its first and last reading.

    Each reading generates the grid timestamps since the previous reading, which avoids a calendar table join.
    """
    deduplicated = deduplicate_by_time(
        readings.dropna(subset="load_power"), INVERTER_KEY, ["load_power"]
    )
    grid_time_after_previous = add_seconds(
        period_start(step_s, "previous.time"), step_s
    )
    start_s = F.unix_seconds(
        F.coalesce(grid_time_after_previous, period_ceiling(step_s))
    )
    end_s = F.unix_seconds(period_start(step_s))
    load = F.col("load_power").cast("double")
    previous_load = F.col("previous.load_power").cast("double")
    gap_micros = micros_between("previous.time", "time")
    interpolated_load = previous_load + (load - previous_load) * (
        micros_between("previous.time", "mark") / gap_micros
    )
    is_measured = F.col("mark") == F.col("time")
    can_interpolate = gap_micros <= MAX_BRIDGED_GAP_S * MICROS_PER_SECOND
    return (
        with_previous(deduplicated, INVERTER_KEY, ["load_power"])
        .withColumn(
            "mark",
            F.explode(
                F.when(
                    start_s <= end_s,
                    F.sequence(start_s, end_s, F.lit(step_s).cast("long")),
                )
            ),
        )
        .withColumn("mark", F.timestamp_seconds("mark"))
        .select(
            *INVERTER_KEY,
            F.col("mark").alias("time"),
            F.when(is_measured, load)
            .when(can_interpolate, interpolated_load)
            .alias("load_w"),
            F.when(is_measured, "measured")
            .when(can_interpolate, "interpolated")
            .otherwise("gap")
            .alias("origin"),
        )
    )


def load_duration_curve(
    readings: DataFrame, percents: Sequence[int] = EXCEEDANCE_PERCENTS
) -> DataFrame:
    """Estimate the load each site exceeds for the given percentages of its minutes, using mergeable quantile sketches."""
    quantiles = [(100 - percent) / 100 for percent in percents]
    return (
        build_site_series(readings, {"load_w": F.col("load_power")})
        .dropna(subset="load_w")
        .groupBy("site_name")
        .agg(
            F.count("*").alias("minutes"),
            F.percentile_approx("load_w", quantiles, _PERCENTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .select("site_name", "minutes", F.posexplode("levels").alias("index", "load_w"))
        .select(
            "site_name",
            F.lit(list(percents))[F.col("index")].alias("exceeded_pct"),
            "minutes",
            "load_w",
        )
    )
