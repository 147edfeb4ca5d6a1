"""Live site reports: current power flow, and today's energy and peak power."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import whole_seconds_between
from sunledger.functions.grading import LOOKBACK_S, is_stale
from sunledger.functions.rounding import exact_mean, coalesce_zero
from sunledger.functions.tariffs import FlatTariff, compute_savings
from sunledger.operators.latest import get_latest_row_per_key
from sunledger.operators.periods import ReportTime
from sunledger.plans.registry.roster import left_join_enabled_sites
from sunledger.plans.rollups import round_kwh, site_day_usage, build_site_series
from sunledger.sources.schemas import INVERTER_KEY

# Listed in table column order, which is the tie-break order for rows with the same timestamp.
FLOW_COLUMNS = [
    "pv1_power",
    "pv2_power",
    "battery_voltage",
    "battery_power",
    "battery_soc",
    "battery_temp",
    "grid_voltage",
    "grid_frequency",
    "grid_power",
    "load_power",
]

# Default load for a site without a valid counter; `has_data` distinguishes it from a measured value.
_PLACEHOLDER_LOAD_KWH = 1


def live_flow(
    readings: DataFrame, sites: DataFrame, report_time: ReportTime
) -> DataFrame:
    """Return current power, battery and grid status, and data age for each enabled site.

    Uses each inverter's latest reading within `LOOKBACK_S`, even if it is a failed poll. Sites with no
    readings in that window get zeros, with `has_data` set to false.
    """
    latest = get_latest_row_per_key(
        report_time.trailing(readings, timedelta(seconds=LOOKBACK_S)),
        INVERTER_KEY,
        FLOW_COLUMNS,
    )
    site_flows = latest.groupBy("site_name").agg(
        *(F.sum(power).alias(name) for name, power in flow_power_columns().items()),
        exact_mean("battery_soc").alias("soc"),
        exact_mean("battery_temp").alias("batt_temp"),
        exact_mean("battery_voltage").alias("batt_v"),
        exact_mean("grid_voltage").alias("grid_v"),
        exact_mean("grid_frequency").alias("grid_hz"),
        F.max("time").alias("last_poll"),
    )
    age_s = whole_seconds_between("last_poll", F.lit(report_time.now))
    decimal_scales = {"soc": 1, "batt_temp": 1, "batt_v": 2, "grid_v": 1, "grid_hz": 2}
    return left_join_enabled_sites(sites, site_flows).select(
        "site_name",
        *(display_watts(name).alias(name) for name in flow_power_columns()),
        *(
            display_level(name, scale).alias(name)
            for name, scale in decimal_scales.items()
        ),
        "last_poll",
        age_s.alias("age_s"),
        is_stale(age_s).alias("stale"),
        F.col("last_poll").isNotNull().alias("has_data"),
    )


def today_energy(
    readings: DataFrame, sites: DataFrame, report_time: ReportTime, tariff: FlatTariff
) -> DataFrame:
    """Compute today's load, import and solar energy, self-sufficiency and savings per enabled site."""
    usage = site_day_usage(
        report_time.day_so_far(readings, measures.COUNTER_SETTLED_HOUR),
        report_time.zone,
    )
    return left_join_enabled_sites(sites, usage).select(
        "site_name",
        *display_usage_columns(),
        F.bround(compute_savings(tariff, *_load_and_grid_columns()), 2)
        .cast("decimal(15,2)")
        .alias("savings"),
        F.col("local_day").isNotNull().alias("has_data"),
    )


def today_peaks(
    readings: DataFrame, sites: DataFrame, report_time: ReportTime
) -> DataFrame:
    """Compute today's peak one-minute solar power, load and grid import per enabled site."""
    power_cols = {
        "peak_pv": measures.pv_power(),
        "peak_load": F.col("load_power"),
        "peak_grid": measures.grid_import_power(),
    }
    minute_series = build_site_series(
        report_time.day_so_far(readings, measures.COUNTER_SETTLED_HOUR), power_cols
    )
    peaks = minute_series.groupBy("site_name").agg(
        *(F.max(name).alias(name) for name in power_cols)
    )
    return left_join_enabled_sites(sites, peaks).fillna(0.0)


def flow_power_columns() -> dict[str, Column]:
    """Return the solar, battery, grid and load power columns, which are additive across a site's inverters."""
    source_cols = {
        "batt_w": "battery_power",
        "grid_w": "grid_power",
        "load_w": "load_power",
    }
    return {
        "solar_w": measures.pv_power(),
        **{name: F.col(column) for name, column in source_cols.items()},
    }


def display_usage_columns() -> list[Column]:
    """Return display columns for `site_day_usage`, with defaults for nulls, plus the derived self-sufficiency."""
    load_kwh, grid_kwh = _load_and_grid_columns()
    return [
        round_kwh(load_kwh).alias("load_kwh"),
        round_kwh(grid_kwh).alias("grid_kwh"),
        round_kwh(coalesce_zero("pv_kwh")).alias("pv_kwh"),
        measures.self_sufficiency(load_kwh, grid_kwh).alias("self_suff"),
    ]


def display_watts(total_power: Column | str) -> Column:
    """Round a decimal power total to whole watts, treating null as 0."""
    return F.round(coalesce_zero(total_power)).cast("long")


def display_level(value: Column | str, scale: int) -> Column:
    """Round a decimal mean to `scale` places, half away from zero, treating null as 0."""
    return coalesce_zero(value).cast(f"decimal(9,{scale})")


def _load_and_grid_columns() -> tuple[Column, Column]:
    return F.coalesce("load_kwh", F.lit(_PLACEHOLDER_LOAD_KWH)), coalesce_zero(
        "grid_kwh"
    )
