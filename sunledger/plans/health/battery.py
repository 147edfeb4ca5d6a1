"""How batteries are used and how much they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.grading import battery_state
from sunledger.functions.measures import MAX_BRIDGED_GAP_S
from sunledger.operators.latest import deduplicate_by_time
from sunledger.operators.rainflow import half_cycles
from sunledger.operators.sequence import find_runs
from sunledger.plans.rollups import INVERTER_DAY_KEY, with_local_day
from sunledger.sources.schemas import INVERTER_KEY

# A smaller fall in charge, in percentage points, is mostly rounding and says little about capacity.
_MIN_SOC_DROP = 5
_DEPTH_BIN_WIDTH = 10


def battery_sessions(readings: DataFrame) -> DataFrame:
    """Unbroken spells of charging or discharging per inverter. Idling or a long silence ends one."""
    sessions = find_runs(
        readings.dropna(subset="battery_power").withColumn(
            "state", battery_state(F.col("battery_power"))
        ),
        INVERTER_KEY,
        ["state"],
        totals={
            "soc_start": (
                lambda soc: F.min_by(soc, "started_at"),
                F.col("battery_soc"),
            ),
            "soc_end": (lambda soc: F.max_by(soc, "started_at"), F.col("battery_soc")),
            "peak_w": (F.max, F.abs("battery_power")),
        },
        max_gap_s=MAX_BRIDGED_GAP_S,
        keep=F.col("state") != "idle",
        greatest_in=["battery_power", "battery_soc", "state"],
    )
    shown = [
        "started_at",
        "ended_at",
        "state",
        "points",
        "soc_start",
        "soc_end",
        "peak_w",
    ]
    return sessions.select(*INVERTER_KEY, *shown)


def battery_capacity_estimate(readings: DataFrame, zone: str) -> DataFrame:
    """Each battery's usable kWh: the median of energy delivered per charge lost, over pure discharges."""
    columns = ["battery_soc", "daily_battery_charge", "daily_battery_discharge"]
    points = with_local_day(
        deduplicate_by_time(readings.dropna(subset=columns), INVERTER_KEY, columns),
        zone,
    )
    day = Window.partitionBy(*INVERTER_DAY_KEY).orderBy("time")
    gained, charged, delivered = (
        F.col(name) - F.lag(name).over(day) for name in columns
    )
    steps = points.withColumns(
        {"fall": -gained, "charged": charged, "delivered": delivered}
    )
    estimate = F.col("delivered").cast("double") * 100 / F.col("fall").cast("double")
    return (
        steps.filter(
            (F.col("fall") >= _MIN_SOC_DROP)
            & (F.col("charged") == 0)
            & (F.col("delivered") > 0)
        ).groupBy(*INVERTER_KEY)
        # Spark keeps a count per distinct value, and these ratios of coarse steps have few of them.
        .agg(F.count("*").alias("samples"), F.median(estimate).alias("capacity_kwh"))
    )


def battery_cycle_depths(readings: DataFrame) -> DataFrame:
    """Each battery's rainflow cycles by band of depth, also as the equivalent number of full cycles."""
    points = deduplicate_by_time(
        readings.dropna(subset="battery_soc"), INVERTER_KEY, ["battery_soc"]
    )
    halves = F.col("half_cycles").cast("decimal(18,0)")
    depth = F.col("depth").cast("decimal(6,0)") * F.expr("0.1")
    return (
        half_cycles(points, INVERTER_KEY, level=F.col("battery_soc") * 10)
        .groupBy(
            *INVERTER_KEY,
            (F.ceil(depth / _DEPTH_BIN_WIDTH) * _DEPTH_BIN_WIDTH)
            .cast("int")
            .alias("depth_band"),
        )
        .agg(
            (F.sum(halves) / 2).cast("decimal(19,1)").alias("cycles"),
            (F.sum(halves * depth) / 200).cast("decimal(19,4)").alias("full_cycles"),
        )
    )
