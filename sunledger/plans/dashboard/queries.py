"""Entry points that build dashboard reports from a folder of fleet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.dashboard import (
    advice,
    charts,
    energy,
    export,
    live,
    overview,
    requests,
    weather,
)
from sunledger.plans.registry.queries import site_list
from sunledger.session import new_scratch_path
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet


def live_flow(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enabled site's current power flow, battery and grid status, and data age."""
    fleet = Fleet(spark, folder, settings)
    return live.live_flow(fleet.todays_readings, fleet.sites, fleet.report_time)


def live_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current advice, flow state and sunrise countdown for each enabled site with live data."""
    fleet = Fleet(spark, folder, settings)
    flow = live.live_flow(fleet.todays_readings, fleet.sites, fleet.report_time)
    return advice.live_status(
        flow, weather.newest_observations(fleet.weather), fleet.report_time
    )


def today_energy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enabled site's energy so far today, with self-sufficiency and savings."""
    fleet = Fleet(spark, folder, settings)
    return live.today_energy(
        fleet.todays_readings, fleet.sites, fleet.report_time, settings.tariffs.flat
    )


def today_peaks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enabled site's peak solar power, load and grid import so far today."""
    fleet = Fleet(spark, folder, settings)
    return live.today_peaks(fleet.todays_readings, fleet.sites, fleet.report_time)


def monthly_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enabled site's month-to-date yield and import, priced under both tariffs."""
    fleet = Fleet(spark, folder, settings)
    return energy.monthly_report(
        fleet.months_readings, fleet.sites, fleet.report_time, settings.tariffs
    )


def daily_energy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's daily yield, load, import and battery throughput over the last 14 days."""
    fleet = Fleet(spark, folder, settings)
    return _compute_daily_energy(fleet)


def recent_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's last seven days with data, with today flagged as in progress."""
    fleet = Fleet(spark, folder, settings)
    return energy.recent_days(_compute_daily_energy(fleet), fleet.report_time)


def latest_weather(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's latest weather observation, with an icon and a description."""
    fleet = Fleet(spark, folder, settings)
    return weather.latest_weather(fleet.weather, fleet.table("weather_codes"))


def sunrise_countdown(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time until sunrise for each night-time weather observation."""
    return weather.sunrise_countdown(Fleet(spark, folder, settings).weather)


def site_overview(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the front-page summary per enabled site: live flow, daily and monthly energy, peak load and weather."""
    fleet = Fleet(spark, folder, settings)
    current_weather = weather.latest_weather(
        fleet.weather, fleet.table("weather_codes")
    )
    return overview.site_overview(
        fleet.months_readings, fleet.sites, current_weather, fleet.report_time
    )


def report_labels(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each enabled site's live metrics as formatted strings for wall displays and notifications."""
    fleet = Fleet(spark, folder, settings)
    readings = fleet.todays_readings
    sites = fleet.sites
    report_time = fleet.report_time
    return overview.report_labels(
        flow=live.live_flow(readings, sites, report_time),
        today=live.today_energy(readings, sites, report_time, settings.tariffs.flat),
        weather=weather.newest_observations(fleet.weather),
        zone=settings.zone,
        tariff=settings.chosen_tariff,
    )


def pv_chart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's solar power by inverter and minute, with site totals."""
    fleet = Fleet(spark, folder, settings)
    return charts.pv_chart(fleet.todays_readings, fleet.report_time)


def load_chart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's load by inverter and minute, with site totals."""
    fleet = Fleet(spark, folder, settings)
    return charts.load_chart(fleet.todays_readings, fleet.report_time)


def battery_chart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's battery power and state of charge by site and minute."""
    fleet = Fleet(spark, folder, settings)
    return charts.battery_chart(fleet.todays_readings, fleet.report_time)


def grid_chart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's grid power and mains voltage by site and minute."""
    fleet = Fleet(spark, folder, settings)
    return charts.grid_chart(fleet.todays_readings, fleet.report_time)


def temperature_chart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's inverter, DC and battery temperatures by inverter and minute."""
    fleet = Fleet(spark, folder, settings)
    return charts.temperature_chart(fleet.todays_readings, fleet.report_time)


def operating_envelope(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shared axis bounds for each site's charts today."""
    fleet = Fleet(spark, folder, settings)
    return charts.operating_envelope(fleet.todays_readings, fleet.report_time)


def inverter_day_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per inverter and day, with arrays of per-minute values."""
    return charts.inverter_day_series(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def chart_downsample(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Downsample each site's solar history for long-range charts, preserving minima and maxima."""
    return charts.chart_downsample(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def power_advice(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return appliance usage advice per site and minute over the full history."""
    return advice.power_advice(Fleet(spark, folder, settings).readings, settings.zone)


def flow_states(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the minutes spent in each power flow state per site and day."""
    return advice.flow_states(Fleet(spark, folder, settings).readings, settings.zone)


def resolve_requested_site(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each logged request to the site that the dashboard opens."""
    fleet = Fleet(spark, folder, settings)
    return requests.resolve_requested_site(
        fleet.table("dashboard_requests"), fleet.sites
    )


def site_pattern_match(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the sites that each requested name matches when treated as a pattern."""
    fleet = Fleet(spark, folder, settings)
    return requests.site_pattern_match(
        fleet.table("dashboard_requests"), fleet.readings
    )


def request_replay(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the expected live flow response for each logged flow request."""
    fleet = Fleet(spark, folder, settings)
    return requests.request_replay(fleet.table("dashboard_requests"), fleet.readings)


def dashboard_export(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the front-page reports as JSON, then read the files back and return the parsed fields."""
    export_paths = publish_reports(
        spark, folder, FRONT_PAGE_REPORTS, new_scratch_path(spark, "export"), settings
    )
    parsed_dfs = [
        export.parse_exported_fields(spark.read.text(path), name)
        for name, path in export_paths.items()
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


FRONT_PAGE_REPORTS = ("live_flow", "monthly_report", "latest_weather", "daily_energy")

EXPORTABLE_REPORTS = {
    "site_list": site_list,
    "site_overview": site_overview,
    "live_flow": live_flow,
    "live_status": live_status,
    "report_labels": report_labels,
    "today_energy": today_energy,
    "today_peaks": today_peaks,
    "monthly_report": monthly_report,
    "daily_energy": daily_energy,
    "recent_days": recent_days,
    "latest_weather": latest_weather,
    "pv_chart": pv_chart,
    "load_chart": load_chart,
    "battery_chart": battery_chart,
    "grid_chart": grid_chart,
    "temperature_chart": temperature_chart,
    "operating_envelope": operating_envelope,
}


def publish_reports(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    target: str,
    settings: Settings = DEFAULTS,
) -> dict[str, str]:
    """Export the named reports under `target` as of a single report time. Names are validated before any write."""
    if unknown := sorted(set(names) - set(EXPORTABLE_REPORTS)):
        raise ValueError(
            f"Unknown reports {unknown}; choose from {sorted(EXPORTABLE_REPORTS)}"
        )
    settings = replace(settings, now=Fleet(spark, folder, settings).report_time.now)
    return export.export_json(
        {name: EXPORTABLE_REPORTS[name](spark, folder, settings) for name in names},
        target,
    )


def _compute_daily_energy(fleet: Fleet, days: int = 14) -> DataFrame:
    report_time = fleet.report_time
    return energy.daily_energy(
        fleet.readings_since(report_time.just_after(timedelta(days=days))),
        report_time,
        days,
    )
