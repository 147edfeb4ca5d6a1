"""Energy reports over a folder of fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.energy import (
    billing,
    counters,
    fleet_totals,
    load_series,
    weather_context,
)
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet


def daily_savings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each site's daily solar savings under both tariffs."""
    return billing.daily_savings(
        Fleet(spark, folder, settings).readings, settings.zone, settings.tariffs
    )


def month_to_date_bill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each site's month-to-date grid bill by applying the tariff blocks to its cumulative import."""
    return billing.month_to_date_bill(
        Fleet(spark, folder, settings).readings, settings.zone, settings.tariffs
    )


def tariff_comparison(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify the cheaper tariff per site and month."""
    return billing.tariff_comparison(month_to_date_bill(spark, folder, settings))


def self_sufficiency_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank sites by monthly self-sufficiency and report their rank changes."""
    return billing.self_sufficiency_ranking(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def end_of_day_counters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inverter's end-of-day energy counters."""
    return counters.end_of_day_counters(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def hourly_energy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inverter's hourly energy consumption, accounting for counter resets."""
    return counters.hourly_energy(Fleet(spark, folder, settings).readings)


def lifetime_yield(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's yield from its lifetime counter, correcting for rollovers."""
    return counters.lifetime_yield(Fleet(spark, folder, settings).readings)


def energy_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each daily PV counter with the energy integrated from the power samples."""
    return counters.energy_reconciliation(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def midnight_carryover(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days on which a late counter reset inflates a site's grid import."""
    return counters.midnight_carryover(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def fleet_energy_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate fleet yield and import by vendor, month and day, with subtotals."""
    fleet = Fleet(spark, folder, settings)
    return fleet_totals.fleet_energy_rollup(fleet.readings, fleet.sites, settings.zone)


def fleet_peak_demand(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each day's hour of peak grid import and the top ten contributing sites."""
    return fleet_totals.fleet_peak_demand(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def resampled_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample each inverter's load to 15-minute intervals, interpolating across short gaps."""
    return load_series.resampled_load(Fleet(spark, folder, settings).readings)


def load_duration_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the load levels that each site exceeds for given percentages of the time."""
    return load_series.load_duration_curve(Fleet(spark, folder, settings).readings)


def readings_with_weather(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each reading to its site's latest weather observation as of the reading time."""
    fleet = Fleet(spark, folder, settings)
    return weather_context.readings_with_weather(fleet.readings, fleet.weather)


def yield_by_condition(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean PV power per site and weather condition."""
    fleet = Fleet(spark, folder, settings)
    enriched_readings = weather_context.readings_with_weather(
        fleet.readings, fleet.weather
    )
    return weather_context.yield_by_condition(
        enriched_readings, fleet.table("weather_codes")
    )
