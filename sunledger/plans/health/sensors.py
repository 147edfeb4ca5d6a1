"""Fault detection based on an inverter's own readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.grading import is_active
from sunledger.operators.sequence import find_runs
from sunledger.plans.rollups import INVERTER_DAY_KEY, with_local_day
from sunledger.sources.schemas import INVERTER_KEY

# Measures that always fluctuate on a working inverter.
_FLUCTUATING_MEASURES = ["battery_voltage", "grid_voltage", "load_power"]


def frozen_readings(readings: DataFrame, min_points: int = 4) -> DataFrame:
    """Find periods in which a logger repeatedly reported identical voltages and load."""
    nonzero_readings = readings.dropna(subset=_FLUCTUATING_MEASURES).filter(
        " OR ".join(f"{name} != 0" for name in _FLUCTUATING_MEASURES)
    )
    frozen_runs = find_runs(
        nonzero_readings,
        INVERTER_KEY,
        _FLUCTUATING_MEASURES,
        keep=F.col("points") >= min_points,
        greatest_in=_FLUCTUATING_MEASURES,
    )
    return frozen_runs.select(
        *INVERTER_KEY, "started_at", "ended_at", "points", *_FLUCTUATING_MEASURES
    )


def string_imbalance(
    readings: DataFrame, zone: str, baseline_days: int = 14
) -> DataFrame:
    """Compare the second PV string's daily share of power with its median over the preceding `baseline_days` days."""
    pv1_power = F.col("pv1_power")
    pv2_power = F.col("pv2_power")
    active_readings = readings.filter(
        (pv1_power >= 0) & (pv2_power >= 0) & is_active(pv1_power + pv2_power)
    )
    pv2_share = F.sum(pv2_power).cast("double") / F.sum(pv1_power + pv2_power).cast(
        "double"
    )
    baseline_window = (
        Window.partitionBy(*INVERTER_KEY)
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        with_local_day(active_readings, zone)
        .groupBy(*INVERTER_DAY_KEY)
        .agg(F.count("*").alias("samples"), pv2_share.alias("share"))
        .withColumn("usual_share", F.percentile("share", 0.5).over(baseline_window))
        .withColumn("relative_share", F.try_divide("share", "usual_share"))
    )
