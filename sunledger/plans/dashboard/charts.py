"""Per-minute time series for charts. Minutes without readings are omitted, not gap-filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import HOUR, local_minute_of_day, local_period_start
from sunledger.functions.rounding import round_float_noise, coalesce_zero, whole
from sunledger.operators.periods import ReportTime
from sunledger.plans.rollups import (
    INVERTER_DAY_KEY,
    aggregate_inverter_means,
    build_site_series,
    with_local_day,
)
from sunledger.sources.schemas import INVERTER_KEY

# Chart axes: rounding steps for the limits, margins, and the default range when there is no mains voltage.
_BATTERY_STEP_W = 500
_VOLT_STEP = 5
_VOLT_MARGIN_BELOW, _VOLT_MARGIN_ABOVE = 10, 5
_DEFAULT_VOLT_LOW, _DEFAULT_VOLT_HIGH = 215, 260


def pv_chart(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Return today's solar power per inverter and minute, with the site total on every row."""
    return _with_site_total(
        report_time.day_so_far(readings), "pv_w", measures.pv_power()
    )


def load_chart(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Return today's load per inverter and minute, with the site total on every row."""
    return _with_site_total(
        report_time.day_so_far(readings), "load_w", F.col("load_power")
    )


def battery_chart(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Return today's battery power (negative when charging) and state of charge per site and minute."""
    return build_site_series(
        report_time.day_so_far(readings),
        {"batt_w": F.col("battery_power")},
        {"soc": F.col("battery_soc")},
    )


def grid_chart(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Return today's grid power (positive when importing) and mains voltage per site and minute."""
    return build_site_series(
        report_time.day_so_far(readings),
        {"grid_w": F.col("grid_power")},
        {"grid_v": F.col("grid_voltage")},
    )


def temperature_chart(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Return today's inverter, DC and battery temperatures per inverter and minute, excluding sentinel values."""
    temperatures = {
        "inv_temp": measures.clean_electronics_temp("inverter_temp"),
        "dc_temp": measures.clean_electronics_temp("dc_temp"),
        "batt_temp": measures.battery_temp(),
    }
    return aggregate_inverter_means(report_time.day_so_far(readings), temperatures)


def operating_envelope(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Compute shared axis bounds for each site's charts today: time range, battery power limit and voltage range."""
    minute_series = build_site_series(
        report_time.day_so_far(readings),
        {"batt_w": F.col("battery_power")},
        {"grid_v": F.col("grid_voltage")},
    )
    max_abs_battery_w = F.nullif(
        F.max(F.abs(round_float_noise(F.col("batt_w")))), F.lit(0.0)
    )
    voltage = round_float_noise(F.col("grid_v"))
    mains_voltage = F.when(voltage > measures.OUTAGE_THRESHOLD_V, voltage)
    volt_low = (
        F.floor(F.min(mains_voltage) / _VOLT_STEP) * _VOLT_STEP - _VOLT_MARGIN_BELOW
    )
    volt_high = (
        F.ceil(F.max(mains_voltage) / _VOLT_STEP) * _VOLT_STEP + _VOLT_MARGIN_ABOVE
    )
    return minute_series.groupBy("site_name").agg(
        F.min("time").alias("first_minute"),
        F.max("time").alias("last_minute"),
        (F.ceil(max_abs_battery_w / _BATTERY_STEP_W) * _BATTERY_STEP_W).alias(
            "batt_limit_w"
        ),
        F.coalesce(volt_low, F.lit(_DEFAULT_VOLT_LOW)).alias("volt_low"),
        F.coalesce(volt_high, F.lit(_DEFAULT_VOLT_HIGH)).alias("volt_high"),
    )


def inverter_day_series(readings: DataFrame, zone: str) -> DataFrame:
    """Return one row per inverter and day with parallel arrays of local minute, solar watts and load watts.

    Readings are aggregated by minute first, so array size is bounded by the number of minutes in a day.
    """
    minute_means = aggregate_inverter_means(
        readings, {"pv_w": measures.pv_power(), "load_w": F.col("load_power")}
    )
    point = F.struct(
        local_minute_of_day(zone).alias("minutes"),
        *(
            whole(coalesce_zero(name)).cast("int").alias(name)
            for name in ("pv_w", "load_w")
        ),
    )
    return (
        with_local_day(minute_means, zone)
        .groupBy(*INVERTER_DAY_KEY)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(*INVERTER_DAY_KEY, "points.minutes", "points.pv_w", "points.load_w")
    )


def chart_downsample(
    readings: DataFrame, zone: str, period_s: int = 6 * HOUR
) -> DataFrame:
    """Downsample each site's solar history to the first, last, minimum and maximum points of every period.

    These four points preserve the shape of a line chart (M4 aggregation, Jugel et al. 2014).
    """
    minute_series = (
        build_site_series(readings, {"pv_w": measures.pv_power()})
        .dropna(subset="pv_w")
        .select("site_name", "time", whole(F.col("pv_w")).alias("combined_w"))
    )
    point = F.struct("time", "combined_w")
    watts = F.col("combined_w")
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(watts, "time")),
        F.min_by(point, F.struct(-watts, "time")),
    )
    return (
        minute_series.groupBy(
            "site_name", local_period_start(period_s, zone).alias("period_start")
        )
        .agg(F.array_distinct(m4_points).alias("outline"))
        .select("site_name", "period_start", F.inline("outline"))
    )


def _with_site_total(readings: DataFrame, col_name: str, power: Column) -> DataFrame:
    inverter_means = aggregate_inverter_means(readings, {col_name: power})
    site_totals = inverter_means.groupBy("site_name", "time").agg(
        F.sum(col_name).alias("combined_w")
    )
    return inverter_means.join(site_totals, ["site_name", "time"]).select(
        *INVERTER_KEY, "time", col_name, "combined_w"
    )
