"""Store maintenance queries over a folder of fleet tables. Jobs write to scratch tables, never to the input."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.periods import filter_time_range
from sunledger.plans.upkeep import backfill, rewrite
from sunledger.plans.upkeep.daily_rollup import DailyRollup
from sunledger.session import new_scratch_path, with_small_splits
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet, read_site_readings
from sunledger.sources.store import Store
from sunledger.sources.table import Table

# The sample fleet site that these dry runs use unless the settings specify another. The underlying jobs
# have no default site.
SAMPLE_SITE = "Quillfield Works"


def legacy_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the legacy store into a copy of the readings and return the appended rows."""
    fleet = Fleet(spark, folder, settings, strict=True)
    readings_table = Store(
        spark, new_scratch_path(spark, "backfill"), settings.zone
    ).readings
    readings_table.load(
        Fleet(with_small_splits(spark), folder, settings, strict=True).readings
    )
    base_version = readings_table.version()
    backfill.backfill(
        fleet.table("legacy_readings"),
        readings_table,
        _get_legacy_site(settings),
        schemas.MODBUS_VENDOR,
    )
    return readings_table.written_since(base_version).selectExpr(
        *schemas.READINGS.names
    )


def import_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each site's row count, time range, duplicates, conflicts and legacy readings not yet imported."""
    fleet = Fleet(spark, folder, settings)
    return backfill.build_import_audit(
        fleet.readings, fleet.table("legacy_readings"), _get_legacy_site(settings)
    )


def clean_readings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the readings with sentinel values and invalid counters set to null, and read them back."""
    readings = Fleet(spark, folder, settings, strict=True).readings
    cleaned_table = Table(spark, new_scratch_path(spark, "clean-readings"))
    cleaned_table.replace(rewrite.clean_readings(readings))
    return cleaned_table.read()


def readings_compaction(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact the readings by local date, dropping exact duplicates, and return before and after counts per date."""
    store = Store(spark, new_scratch_path(spark, "compaction"), settings.zone)
    return rewrite.compact_readings(
        store, source=Fleet(spark, folder, settings, strict=True).readings
    )


def daily_rollup_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily rollup from history, refresh it with the last 24 hours and the legacy store, and return it."""
    fleet = Fleet(spark, folder, settings)
    cutoff = fleet.report_time.now - timedelta(hours=24)
    rollup = DailyRollup(spark, new_scratch_path(spark, "daily-rollup"), settings.zone)
    rollup.refresh(
        filter_time_range(fleet.readings, last=cutoff - timedelta.resolution)
    )
    rollup.refresh(filter_time_range(fleet.readings, first=cutoff))
    rollup.refresh(
        backfill.convert_legacy_readings(
            fleet.table("legacy_readings"), _get_legacy_site(settings)
        )
    )
    return rollup.read()


def site_readings_lookup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all readings to a store, then query it for one site's last 14 days."""
    fleet = Fleet(spark, folder, settings, strict=True)
    store = Store(spark, new_scratch_path(spark, "lookup"), settings.zone)
    store.readings.replace(fleet.table("solar_readings"))
    now = fleet.report_time.now
    return read_site_readings(
        spark,
        store.root,
        settings.sites or SAMPLE_SITE.lower(),
        now - timedelta(days=14),
        now,
    )


def _get_legacy_site(settings: Settings) -> str:
    return settings.legacy_site or SAMPLE_SITE
