"""Health reports over a folder of fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.health import battery, neighbours, outages, polling, sensors
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet


def battery_sessions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each battery's charging and discharging sessions."""
    return battery.battery_sessions(Fleet(spark, folder, settings).readings)


def battery_capacity_estimate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each battery's usable capacity from its discharges."""
    return battery.battery_capacity_estimate(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def battery_cycle_depths(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each battery's charge cycles by depth, for wear and warranty tracking."""
    return battery.battery_cycle_depths(Fleet(spark, folder, settings).readings)


def supply_quality(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the minutes of out-of-tolerance grid voltage and frequency per site and day."""
    return outages.supply_quality(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def grid_outages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's grid outages with the minimum battery state of charge during each."""
    return outages.grid_outages(Fleet(spark, folder, settings).readings)


def regional_outages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge overlapping outages at nearby sites into events."""
    fleet = Fleet(spark, folder, settings)
    return outages.regional_outages(outages.grid_outages(fleet.readings), fleet.sites)


def site_neighbourhoods(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster sites by proximity."""
    return neighbours.site_neighbourhoods(Fleet(spark, folder, settings).sites)


def neighbour_yield(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each site's daily yield with that of nearby sites."""
    fleet = Fleet(spark, folder, settings)
    return neighbours.neighbour_yield(fleet.readings, fleet.sites, settings.zone)


def frozen_readings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods in which a logger repeated the same values."""
    return sensors.frozen_readings(Fleet(spark, folder, settings).readings)


def string_imbalance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the power split between each inverter's two PV strings with its recent baseline."""
    return sensors.string_imbalance(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def poll_reliability(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each inverter's daily poll failures, failure streaks and poll latency."""
    return polling.poll_reliability(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def poll_latency_percentiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate median and tail poll latency per vendor."""
    return polling.poll_latency_percentiles(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def active_inverter_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of active inverters per day, per trailing week and to date."""
    return polling.active_inverter_counts(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def site_availability(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how long each enabled site had fresh data on each day."""
    fleet = Fleet(spark, folder, settings)
    return polling.site_availability(fleet.readings, fleet.sites, settings.zone)
