"""Spatial clustering of sites and yield comparison between neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.measures import has_pv_counter
from sunledger.operators.proximity import cluster_locations, with_neighbour_median
from sunledger.plans.registry.roster import located_sites
from sunledger.plans.rollups import SITE_DAY_KEY, site_day_totals
from sunledger.session import checkpoint_to_shared_folder

# Sites within this radius share the same weather and usually the same grid feeder.
NEIGHBOUR_RADIUS_KM = 2.0


def site_neighbourhoods(
    sites: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group located sites into connected components by proximity, each labelled with its minimum site name."""
    clustered_sites = cluster_locations(_get_site_locations(sites), radius_km)
    clusters = clustered_sites.groupBy("cluster").agg(
        F.min("site_name").alias("neighbourhood"), F.count("*").alias("members")
    )
    return clustered_sites.join(clusters, "cluster").select(
        "site_name", "neighbourhood", "members", "links"
    )


def neighbour_yield(
    readings: DataFrame,
    sites: DataFrame,
    zone: str,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Compare each site's yield index (daily yield over its own median) with the median index of its neighbours.

    A low index indicates a cloudy day if the neighbours' index is also low, and a fault if theirs is high.
    """
    pv_kwh = F.col("pv_kwh").cast("double")
    daily_yield = checkpoint_to_shared_folder(
        site_day_totals(readings.filter(has_pv_counter()), zone)
        .select(*SITE_DAY_KEY, "pv_kwh")
        .join(_get_site_locations(sites), "site_name")
        .withColumn(
            "own_index", pv_kwh / F.median(pv_kwh).over(Window.partitionBy("site_name"))
        )
    )
    return with_neighbour_median(
        daily_yield, "own_index", "local_day", radius_km
    ).select(
        *SITE_DAY_KEY,
        "pv_kwh",
        "own_index",
        "neighbours",
        F.col("neighbour_median").alias("neighbour_index"),
    )


def _get_site_locations(sites: DataFrame) -> DataFrame:
    return located_sites(sites).select("site_name", "latitude", "longitude")
