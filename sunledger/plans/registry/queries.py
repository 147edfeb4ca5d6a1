"""Registry reports and jobs over a folder of fleet tables. Jobs work on a scratch copy of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.plans.registry import changes, devices, history, roster, upkeep
from sunledger.session import new_scratch_path
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet
from sunledger.sources.store import Store
from sunledger.sources.table import Table


def site_list(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the enabled sites in dashboard display order."""
    return roster.site_list(Fleet(spark, folder, settings).sites)


def poll_roster(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inverters, cloud sites and weather locations polled in one collector cycle."""
    return roster.build_poll_roster(Fleet(spark, folder, settings).sites)


def registry_validation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every submitted new site with the registry constraints that it violates."""
    fleet = Fleet(spark, folder, settings)
    return changes.validate_adds(fleet.table("site_changes"), fleet.sites)


def store_setup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Initialise a store from the registry, insert the new sites, and read the registry back."""
    fleet = Fleet(spark, folder, settings)
    store = Store(spark, new_scratch_path(spark, "setup"), settings.zone)
    store.sites.replace(fleet.sites)
    base_version = store.sites.version()
    upkeep.initialize_store(store, fleet.table("site_changes"))
    existing = store.sites.read(version=base_version).withColumn("is_new", F.lit(False))
    inserted = store.sites.written_since(base_version).withColumn("is_new", F.lit(True))
    non_key_cols = schemas.drop_fields(schemas.SITES, "site_name").names
    return existing.unionByName(inserted).select("site_name", *non_key_cols, "is_new")


def registry_merge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the change log into a stored registry and read it back."""
    fleet = Fleet(spark, folder, settings)
    store = Store(spark, new_scratch_path(spark, "merge"), settings.zone)
    store.sites.replace(fleet.sites)
    upkeep.merge_changes(store, fleet.table("site_changes"))
    return store.sites.read().select(*schemas.SITE_DETAIL_COLUMNS)


def registry_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the versions of every site's configuration to a history table and read it back."""
    fleet = Fleet(spark, folder, settings)
    table = Table(spark, new_scratch_path(spark, "site-history"))
    table.replace(
        history.build_registry_history(fleet.sites, fleet.table("site_changes"))
    )
    return table.read()


def registry_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile registered and reporting serials to find silent, unconfirmed and unregistered devices."""
    fleet = Fleet(spark, folder, settings)
    return devices.reconcile_registry(fleet.sites, fleet.readings, fleet.report_time)


def inverter_serial_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the periods in which each inverter position reported the same serial."""
    return devices.build_inverter_serial_history(
        Fleet(spark, folder, settings).readings
    )
