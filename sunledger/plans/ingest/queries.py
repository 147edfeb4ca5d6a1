"""Decoding and ingestion queries over a folder of landed feeds. Ingest jobs write to a scratch store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.ingest import (
    cloud,
    cloud_payloads,
    loader,
    modbus,
    recovery,
    weather,
)
from sunledger.plans.ingest.temperature_history import TemperatureHistory
from sunledger.plans.registry.changes import build_merged_registry
from sunledger.session import checkpoint_to_shared_folder, new_scratch_path
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet, read_table, spread
from sunledger.sources.store import Store


def modbus_ingest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the Modbus polls of registered inverters as typed readings and return the stored rows."""
    return _ingest_and_read(spark, folder, settings, loader.MODBUS)


def cloud_ingest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the usable cloud polls of discovered inverters as typed readings and return the stored rows."""
    return _ingest_and_read(spark, folder, settings, loader.CLOUD)


def weather_ingest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest at most one weather fetch every 15 minutes per site with a location and return the stored rows."""
    return _ingest_and_read(spark, folder, settings, loader.WEATHER)


def ingest_quarantine(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest all feeds and return the quarantined records with their rejection reasons."""
    store = _store_after_ingest(spark, folder, settings, loader.FEEDS)
    return store.quarantine.read().select(
        "feed", "record_id", "time", "reason", "bad_columns"
    )


def quarantine_replay(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest all feeds, apply registry changes, retry the unregistered records and return their outcomes."""
    fleet = Fleet(spark, folder, settings)
    store = _store_after_ingest(spark, folder, settings, loader.FEEDS)
    unregistered = recovery.filter_unregistered(store.quarantine.read())
    merged_sites = checkpoint_to_shared_folder(
        build_merged_registry(fleet.sites, fleet.table("site_changes"))
    )
    for feed in loader.FEEDS:
        recovery.retry_unregistered(
            store, feed, loader.ValidationRules.of(feed, fleet, merged_sites)
        )
    return recovery.get_record_outcomes(store).join(
        unregistered, recovery.RECORD_KEYS, "left_semi"
    )


def cloud_history_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill each cloud inverter's temperature series from the daily histories in its polls and return it."""
    history = TemperatureHistory(
        spark, new_scratch_path(spark, "temperature-history"), settings.zone
    )
    history.merge(spread(read_table(spark, folder, "cloud_polls")))
    return history.read()


def cloud_poll_triage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each cloud poll is usable, with the failure reason if it is not."""
    return cloud.triage_polls(spread(read_table(spark, folder, "cloud_polls")))


def cloud_normalise(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten each usable cloud poll's five payloads into one row of measures."""
    return cloud.normalise_polls(spread(read_table(spark, folder, "cloud_polls")))


def cloud_history_temperatures(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract temperatures from the cloud polls that include daily histories."""
    return cloud.extract_history_temperatures(
        spread(read_table(spark, folder, "cloud_polls"))
    )


def cloud_inverter_discovery(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each cloud site's inverters from its plant, falling back to the registry."""
    fleet = Fleet(spark, folder, settings)
    return cloud.discover_inverters(fleet.sites, fleet.table("cloud_plants"))


def weather_decode(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typed values of each successfully decoded weather response."""
    return weather.extract_weather_values(
        spread(read_table(spark, folder, "weather_fetches")), settings.zone
    )


def register_health(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which Modbus registers fail or return sentinel values on each dongle."""
    fleet = Fleet(spark, folder, settings)
    registers = modbus.load_registers(fleet.table("register_map"))
    return modbus.register_health(fleet.table("modbus_polls"), registers)


def payload_field_drift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the fields and JSON types in cloud payloads to detect schema drift before it produces nulls."""
    return cloud_payloads.payload_field_drift(
        spread(read_table(spark, folder, "cloud_polls"))
    )


def _ingest_and_read(
    spark: SparkSession, folder: str, settings: Settings, feed: loader.Feed
) -> DataFrame:
    return feed.stored_rows(
        _store_after_ingest(spark, folder, settings, [feed])
    ).select(*feed.stored_schema.names)


def _store_after_ingest(
    spark: SparkSession, folder: str, settings: Settings, feeds: Sequence[loader.Feed]
) -> Store:
    fleet = Fleet(spark, folder, settings)
    store = Store(spark, new_scratch_path(spark, "ingest"), settings.zone)
    for feed in feeds:
        loader.ingest(
            store,
            feed,
            fleet.table(feed.landed_table),
            loader.ValidationRules.of(feed, fleet),
        )
    return store
