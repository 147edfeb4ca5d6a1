"""Queries that replay a folder's tables through a streaming job and return its final result."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.periods import filter_time_range
from sunledger.plans.ingest import loader
from sunledger.session import configure, new_scratch_path, with_small_splits
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.files import Folder
from sunledger.sources.fleet import Fleet, read_table, spread
from sunledger.sources.schemas import INVERTER_KEY
from sunledger.sources.store import Store
from sunledger.streaming.alerts import LowBatteryAlerts, StaleAlerts
from sunledger.streaming.cadence import PollSampler, WeatherThrottle
from sunledger.streaming.collector import Collector, CollectorSettings
from sunledger.streaming.dashboard_cycle import DashboardCycles
from sunledger.streaming.energy_totals import EnergyTotals
from sunledger.streaming.live import InverterState, LiveFlow
from sunledger.streaming.minute_series import ClosedMinutes, MinuteSeries
from sunledger.streaming.registry_join import RegistryJoin
from sunledger.streaming.replay import StartQueriesFn, replay, replay_job
from sunledger.streaming.weather_join import WeatherJoin


def collector_service(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the collector over the three landed feeds and summarise the stored data."""
    store = Store(spark, new_scratch_path(spark, "collector"), settings.zone)

    def attach_sources(landing: str, _row_count: int) -> StartQueriesFn:
        return Collector(spark, _single_batch_settings(landing, folder, store)).start

    feeds = {
        feed.landed_table: spread(read_table(spark, folder, feed.landed_table))
        for feed in loader.FEEDS
    }
    replay(feeds, attach_sources)
    return loader.summarise_store(store)


def feeds_to_dashboard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the landed feeds on top of the stored history in two cycles, publishing the dashboard after each.

    The first cycle covers records up to six hours after the history ends. Savings default to the block tariff.
    """
    configure(spark)
    fleet = Fleet(spark, folder)
    store = Store(spark, new_scratch_path(spark, "cycles"), settings.zone)
    history = Fleet(with_small_splits(spark), folder)
    store.readings.load(history.readings)
    store.weather.load(history.weather)
    cutoff = fleet.report_time.now + timedelta(hours=6)
    settings = replace(settings, tariff=settings.tariff or "block")
    with Folder.temporary(spark, "landing") as landing:
        collector_settings = _single_batch_settings(landing.path, folder, store)
        cycles = DashboardCycles(
            spark, collector_settings, f"{store.root}/dashboard", settings
        )
        for cycle, time_range in enumerate(
            [(None, cutoff), (cutoff + timedelta.resolution, None)], 1
        ):
            for feed in loader.FEEDS:
                records = filter_time_range(fleet.table(feed.landed_table), *time_range)
                records.write.parquet(f"{landing.path}/{feed.landed_table}/{cycle}")
            cycles.run(cycle)
    return cycles.read()


def stream_registry_join(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return Modbus polls tagged with their site and inverter from a registry reloaded every five minutes."""
    job = RegistryJoin(
        spark, new_scratch_path(spark, "registry-join"), folder, settings.zone
    )
    return replay_job(
        job, read_table(spark, folder, "modbus_polls").select(*job.COLUMNS)
    )


def stream_weather_throttle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the throttle decision for each weather fetch, accepting at most one per site every 15 minutes."""
    job = WeatherThrottle(
        spark, new_scratch_path(spark, "weather-throttle"), settings.zone
    )
    return replay_job(job, spread(read_table(spark, folder, "weather_fetches")))


def stream_poll_sampler(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every fifth usable cloud poll for each inverter."""
    job = PollSampler(spark, new_scratch_path(spark, "poll-sampler"), settings.zone)
    return replay_job(job, spread(read_table(spark, folder, "cloud_polls")))


def stream_inverter_state(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest reading for each inverter."""
    job = InverterState(spark, new_scratch_path(spark, "inverter-state"))
    return replay_job(job, Fleet(spark, folder, settings).readings)


def stream_live_flow(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final live power flow snapshot for all enabled sites."""
    fleet = Fleet(spark, folder, settings)
    job = LiveFlow(
        spark, new_scratch_path(spark, "live-flow"), lambda: fleet.table("sites")
    )
    return replay_job(job, fleet.readings.select(*job.COLUMNS))


def stream_minute_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return power, state of charge and voltage per site and minute."""
    job = MinuteSeries(spark, new_scratch_path(spark, "minute-series"), settings.zone)
    return replay_job(job, Fleet(spark, folder, settings).readings.select(*job.COLUMNS))


def stream_closed_minutes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-site minute aggregates, each emitted once after a ten-minute watermark passes its window."""
    job = ClosedMinutes(spark, new_scratch_path(spark, "closed-minutes"), settings.zone)
    return replay_job(job, Fleet(spark, folder, settings).readings.select(*job.COLUMNS))


def stream_energy_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return solar yield and grid import per site and month."""
    job = EnergyTotals(spark, new_scratch_path(spark, "energy-totals"), settings.zone)
    return replay_job(job, Fleet(spark, folder, settings).readings.select(*job.COLUMNS))


def stream_stale_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one alert for each time a site's data became stale."""
    job = StaleAlerts(spark, new_scratch_path(spark, "stale-alerts"))
    return replay_job(job, Fleet(spark, folder, settings).readings.select(*job.COLUMNS))


def stream_low_battery_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one alert for each time a battery's state of charge dropped into the red band."""
    job = LowBatteryAlerts(spark, new_scratch_path(spark, "low-battery-alerts"))
    return replay_job(
        job,
        Fleet(spark, folder, settings).readings.select(*job.COLUMNS),
        state_key=INVERTER_KEY,
    )


def stream_weather_join(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each weather observation joined with the solar power measured after it."""
    fleet = Fleet(spark, folder, settings)
    job = WeatherJoin(spark, new_scratch_path(spark, "weather-join"), settings.zone)
    return replay_job(
        job,
        fleet.weather.select(*job.WEATHER_COLUMNS),
        fleet.readings.select(*job.READING_COLUMNS),
    )


def _single_batch_settings(
    landing: str, registry: str, store: Store
) -> CollectorSettings:
    """Return collector settings that process all available files as one batch, since they are not in time order."""
    return CollectorSettings(
        landing,
        registry,
        store.root,
        cycle_s=None,
        zone=store.zone,
        max_batch_bytes=None,
    )
