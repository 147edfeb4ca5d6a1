"""Grid supply quality and outage detection, per site and across neighbouring sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import MINUTE, period_start
from sunledger.functions.measures import OUTAGE_THRESHOLD_V
from sunledger.functions.rounding import round_float_noise
from sunledger.operators.proximity import cluster_events
from sunledger.operators.sequence import find_runs
from sunledger.plans.health.neighbours import NEIGHBOUR_RADIUS_KM
from sunledger.plans.registry.roster import filter_sites_with_coordinates
from sunledger.plans.rollups import SITE_DAY_KEY, build_site_series, with_local_day
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.schemas import SITE_KEY

# The usual tolerances for a 230 V, 50 Hz supply: 10 percent on the voltage and 1 percent on the frequency.
VOLTAGE_LIMITS = (207, 253)
FREQUENCY_LIMITS = (49.5, 50.5)


def supply_quality(readings: DataFrame, zone: str) -> DataFrame:
    """Summarize minutes with grid power, voltage range and out-of-tolerance minutes per site and local day."""
    grid_measures = {
        "volts": F.col("grid_voltage"),
        "hertz": F.nullif("grid_frequency", F.lit(0)),
    }
    site_minutes = build_site_series(
        readings.filter(F.col("grid_voltage") > OUTAGE_THRESHOLD_V),
        added={},
        pooled=grid_measures,
    )
    voltage, frequency = (round_float_noise(F.col(name)) for name in grid_measures)
    return (
        with_local_day(site_minutes, zone)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.min(voltage).alias("lowest_v"),
            F.max(voltage).alias("highest_v"),
            F.count_if(voltage < VOLTAGE_LIMITS[0]).alias("low_voltage_minutes"),
            F.count_if(voltage > VOLTAGE_LIMITS[1]).alias("high_voltage_minutes"),
            F.count_if(~frequency.between(*FREQUENCY_LIMITS)).alias(
                "off_frequency_minutes"
            ),
        )
    )


def grid_outages(readings: DataFrame) -> DataFrame:
    """Find runs of minutes in which none of a site's inverters had grid power. Gaps in the data do not end an outage."""
    site_minutes = (
        readings.dropna(subset="grid_voltage")
        .groupBy("site_name", period_start(MINUTE).alias("time"))
        .agg(
            (F.max("grid_voltage") <= OUTAGE_THRESHOLD_V).alias("is_down"),
            F.min("battery_soc").alias("soc"),
        )
    )
    aggregations = {"lowest_soc": (F.min, F.col("soc"))}
    outages = find_runs(
        site_minutes,
        SITE_KEY,
        ["is_down"],
        aggregations,
        keep=F.col("is_down"),
        size=readings.count(),
    )
    return outages.selectExpr(
        *SITE_KEY,
        "started_at",
        "followed_at AS restored_at",
        "points AS down_minutes",
        "lowest_soc",
    )


def regional_outages(
    outages: DataFrame, sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster outages that overlap in time at nearby sites into events. A single-site event is a local fault."""
    locations = filter_sites_with_coordinates(sites).select(
        "site_name", "latitude", "longitude"
    )
    located_outages = checkpoint_to_shared_folder(
        outages.select("site_name", "started_at", "restored_at").join(
            locations, "site_name"
        )
    )
    return (
        cluster_events(located_outages, "started_at", "restored_at", radius_km)
        .groupBy("cluster")
        .agg(
            F.min(F.struct("started_at", "site_name"))["site_name"].alias("first_site"),
            F.min("started_at").alias("started_at"),
            F.when(
                F.every(F.col("restored_at").isNotNull()), F.max("restored_at")
            ).alias("restored_at"),
            F.count("*").alias("outages"),
            F.count_distinct("site_name").alias("sites"),
        )
        .drop("cluster")
    )
