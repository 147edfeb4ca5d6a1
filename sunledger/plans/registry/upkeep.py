"""Registry maintenance jobs. Each is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.plans.registry.changes import (
    build_merged_registry,
    get_new_sites,
    assign_site_ids,
)
from sunledger.sources import schemas
from sunledger.sources.store import Store
from sunledger.sources.table import Batch, Table

_MERGE_KIND = "merge"


def initialize_store(store: Store, changes: DataFrame | None = None) -> None:
    """Create any missing tables and register new sites. Existing sites are never overwritten."""
    store.ensure_tables()
    if changes is None:
        return
    existing_sites = store.sites.read()
    new_sites = assign_site_ids(get_new_sites(existing_sites, changes), existing_sites)
    if not new_sites.isEmpty():
        store.sites.append(new_sites.select(*schemas.SITES.names))


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Merge changes into the stored registry, skipping those already processed.

    Replaying a change log is not idempotent: an edit that was ignored because it preceded its site's add
    would now match the site. The change IDs of each merge are therefore recorded first, under a merge
    number that only takes effect once the registry has been committed with it.
    """
    if not store.sites.exists():
        raise FileNotFoundError(f"There is no registry at {store.sites.path}")
    # Registries that predate weather support lack the coordinate columns that changes may set.
    base_version = store.sites.ensure(schemas.SITES).version()
    last_merge_number = base_version.batches.get(_MERGE_KIND, 0)
    merge_log = Table(
        store.spark, f"{store.root}/merged_changes", partition_by="merge_number"
    )
    if last_merge_number:
        changes = changes.join(
            merge_log.read(range(1, last_merge_number + 1)), "change_id", "left_anti"
        )
    if changes.isEmpty():
        return
    merge_number = last_merge_number + 1
    merge_log.replace(
        changes.select(
            "change_id", F.lit(merge_number).alias("merge_number")
        ).distinct(),
        [merge_number],
    )
    merged = build_merged_registry(store.sites.read(version=base_version), changes)
    store.sites.replace(
        merged, batch=Batch(_MERGE_KIND, merge_number), based_on=base_version
    )


def migrate_to_weather(store: Store, changes: DataFrame) -> None:
    """Migrate a store that predates weather support, setting site locations from the `locate` changes.

    Changes for unregistered sites would have no effect here, so they are left for a later merge.
    """
    if not store.sites.exists():
        raise FileNotFoundError(
            f"There is no registry to migrate at {store.sites.path}"
        )
    store.sites.ensure(schemas.SITES)
    merge_changes(
        store,
        filter_location_changes(changes).join(
            store.sites.read(), "site_name", "left_semi"
        ),
    )
    store.weather.ensure(schemas.WEATHER)
    schemas.require_columns(store.sites.read().schema, schemas.SITES, store.sites.path)
    schemas.require_columns(
        store.weather.read().schema, schemas.WEATHER, store.weather.path
    )


def filter_location_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that set a site's location and coordinates."""
    return changes.filter(F.col("kind") == "locate")


def build_migration_report(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Report each migrated site's location and whether a `locate` change set it."""
    relocated_sites = (
        filter_location_changes(changes)
        .select("site_name", F.lit(True).alias("relocated"))
        .distinct()
    )
    report_cols = [
        "id",
        "display_name",
        "source_type",
        "enabled",
        "location",
        "latitude",
        "longitude",
    ]
    return (
        sites.select("site_name", *report_cols)
        .join(relocated_sites, "site_name", "left")
        .fillna(False, "relocated")
    )
