"""Dashboard advice and power flow classification, for live data and per-minute history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import grading, measures
from sunledger.functions.clock import local_day, local_hour
from sunledger.functions.rounding import one_place, coalesce_zero, whole
from sunledger.operators.periods import ReportTime
from sunledger.plans.dashboard.weather import is_before_sunrise, time_to_sunrise
from sunledger.plans.rollups import build_site_series


def with_advice(flows_df: DataFrame, zone: str) -> DataFrame:
    """Add `period`, `severity`, `badge` and `message` to a DataFrame with `time`, `solar_w` and `soc`."""
    solar_w = F.col("solar_w")
    period = F.col("period")
    return (
        flows_df.withColumn("period", grading.advice_period(local_hour(zone), solar_w))
        .withColumn("severity", grading.advice_severity(period, F.col("soc"), solar_w))
        .withColumn("wording", grading.advice_message(period, F.col("severity")))
        .select(*flows_df.columns, "period", "severity", "wording.*")
    )


def live_status(
    flow_df: DataFrame, weather_df: DataFrame, report_time: ReportTime
) -> DataFrame:
    """Return the advice, flow pattern and, at night, time to sunrise for each site with live data."""
    live_df = (
        flow_df.filter("has_data")
        .withColumn("time", F.lit(report_time.now))
        .join(weather_df, "site_name", "left")
    )
    countdown_cols = [
        F.when(is_before_sunrise(), remaining).alias(name)
        for name, remaining in time_to_sunrise().items()
    ]
    advice_cols = ["period", "severity", "badge", "message"]
    return with_advice(live_df, report_time.zone).select(
        "site_name",
        "time",
        "stale",
        *advice_cols,
        *_flow_pattern_columns(),
        *countdown_cols,
    )


def power_advice(readings_df: DataFrame, zone: str) -> DataFrame:
    """Return green, amber or red appliance advice for every site and minute with readings."""
    per_minute_df = build_site_series(
        readings_df, {"solar_w": measures.pv_power()}, {"soc": F.col("battery_soc")}
    )
    rounded_df = per_minute_df.withColumns(
        {
            "solar_w": whole(coalesce_zero("solar_w")),
            "soc": one_place(coalesce_zero("soc")),
        }
    )
    return with_advice(rounded_df, zone).drop("badge")


def flow_states(readings_df: DataFrame, zone: str) -> DataFrame:
    """Count the minutes spent in each power flow pattern per site and local day."""
    power_cols = {
        "solar_w": measures.pv_power(),
        "batt_w": F.col("battery_power"),
        "grid_w": F.col("grid_power"),
        "load_w": F.col("load_power"),
    }
    return (
        build_site_series(readings_df, power_cols)
        .withColumns({name: whole(coalesce_zero(name)) for name in power_cols})
        .groupBy(
            "site_name", local_day(zone).alias("local_day"), *_flow_pattern_columns()
        )
        .agg(F.count("*").alias("minutes"))
    )


def _flow_pattern_columns() -> list[Column]:
    solar, battery, grid, load = map(F.col, ("solar_w", "batt_w", "grid_w", "load_w"))
    return [
        grading.grid_state(grid).alias("grid_state"),
        grading.battery_state(battery).alias("battery_state"),
        grading.flow_speed(grid).alias("grid_speed"),
        grading.flow_speed(battery).alias("battery_speed"),
        grading.is_active(solar).alias("solar_active"),
        grading.is_active(load).alias("load_active"),
    ]
