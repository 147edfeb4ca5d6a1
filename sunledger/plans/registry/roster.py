"""Registry views that select the sites and inverters to display and poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.ranking import with_global_row_number
from sunledger.sources.schemas import CLOUD_VENDOR, MODBUS_VENDOR

# Prefix of placeholder serial numbers, entered before the real one has been read from the device.
PLACEHOLDER_PREFIX = "CONFIRM"

_TASK_ORDER = ["modbus", "cloud", "weather"]


def is_placeholder(serial: Column) -> Column:
    """Return whether a serial number is an unconfirmed placeholder."""
    return serial.startswith(PLACEHOLDER_PREFIX)


def filter_enabled_sites(sites: DataFrame, source_type: str | None = None) -> DataFrame:
    """Return the enabled sites, optionally filtered by vendor."""
    enabled_sites = sites.filter("enabled")
    return (
        enabled_sites.filter(F.col("source_type") == source_type)
        if source_type
        else enabled_sites
    )


def filter_sites_with_coordinates(sites: DataFrame) -> DataFrame:
    """Return the sites with a non-null latitude and longitude. Zero is a valid coordinate."""
    return sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def located_sites(sites: DataFrame) -> DataFrame:
    """Return the enabled sites that have the coordinates needed to fetch weather."""
    return filter_sites_with_coordinates(filter_enabled_sites(sites))


def left_join_enabled_sites(sites: DataFrame, report: DataFrame) -> DataFrame:
    """Left join the enabled sites to `report`. Sites missing from the report get a row of nulls."""
    return (
        filter_enabled_sites(sites)
        .select("site_name")
        .join(report, "site_name", "left")
    )


def get_confirmed_inverters(sites: DataFrame) -> DataFrame:
    """Return one row per inverter with a confirmed serial at an enabled Modbus site. `slot` is its array index."""
    return (
        filter_enabled_sites(sites, MODBUS_VENDOR)
        .select("*", F.posexplode("inverters").alias("slot", "entry"))
        .select(
            "*",
            F.col("entry.name").alias("inverter_name"),
            "entry.inverter_sn",
            "entry.dongle_serial",
        )
        .drop("inverters", "entry")
        .filter(~is_placeholder(F.col("inverter_sn")))
    )


def site_list(sites: DataFrame) -> DataFrame:
    """Return the enabled sites, numbered in dashboard display order. The first is the dashboard's default."""
    site_options = filter_enabled_sites(sites).selectExpr(
        "site_name AS name", "display_name AS display"
    )
    return with_global_row_number(site_options, ["display", "name"], "position")


def build_poll_roster(sites: DataFrame) -> DataFrame:
    """Build the ordered tasks of one collector cycle: Modbus inverters, cloud sites, then weather locations."""
    site_cols = ["source_type", "site_name"]
    inverter_cols = ["slot", "inverter_name", "inverter_sn", "dongle_serial"]
    coordinate_cols = ["latitude", "longitude"]
    modbus, cloud, weather = (F.lit(task).alias("task") for task in _TASK_ORDER)
    tasks = (
        get_confirmed_inverters(sites)
        .select(modbus, *site_cols, *inverter_cols)
        .unionByName(
            filter_enabled_sites(sites, CLOUD_VENDOR).select(cloud, *site_cols),
            allowMissingColumns=True,
        )
        .unionByName(
            located_sites(sites).select(weather, *site_cols, *coordinate_cols),
            allowMissingColumns=True,
        )
        .fillna(0, "slot")
        .withColumn("phase", F.array_position(F.lit(_TASK_ORDER), F.col("task")))
    )
    numbered_tasks = with_global_row_number(
        tasks, ["phase", *site_cols, "slot"], "turn"
    )
    return numbered_tasks.select(
        "task", "site_name", *inverter_cols, *coordinate_cols, "turn"
    )
