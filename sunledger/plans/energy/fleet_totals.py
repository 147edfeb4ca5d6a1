"""The fleet as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import HOUR
from sunledger.functions.rounding import coalesce_zero, whole
from sunledger.plans.rollups import (
    ALL,
    site_day_totals,
    build_site_series,
    with_local_day,
)


def fleet_energy_rollup(readings: DataFrame, sites: DataFrame, zone: str) -> DataFrame:
    """Solar yield and grid import per day, per month and overall, each by vendor and for all vendors."""
    days = (
        site_day_totals(readings, zone)
        .join(sites.select("site_name", "source_type"), "site_name", "left")
        .withColumns(
            {
                "vendor": F.coalesce("source_type", F.lit("unregistered")),
                "month": F.date_format("local_day", "yyyy-MM"),
                "day": F.col("local_day").cast("string"),
            }
        )
    )
    levels = [
        [*vendor, *period]
        for vendor in (["vendor"], [])
        for period in (["month", "day"], ["month"], [])
    ]
    return (
        days.groupingSets(levels, "vendor", "month", "day")
        .agg(
            F.count_distinct("site_name").alias("sites"),
            *(
                coalesce_zero(F.sum(name)).cast("decimal(19,2)").alias(name)
                for name in ("pv_kwh", "grid_kwh")
            ),
        )
        .fillna(ALL)
    )


def fleet_peak_demand(readings: DataFrame, zone: str, top: int = 10) -> DataFrame:
    """Each day's hour of greatest grid draw over the fleet, with the `top` sites that drew most in it."""
    draws = build_site_series(
        readings, {"site_w": measures.grid_import_power()}, period_s=HOUR
    )
    # The join below adds this null filter to one of the two uses. With it on both, they share a shuffle.
    site_hours = draws.filter(F.col("time").isNotNull()).withColumn(
        "site_w", whole(F.col("site_w"))
    )
    peaks = (
        with_local_day(
            site_hours.groupBy("time").agg(F.sum("site_w").alias("fleet_w")), zone
        )
        .groupBy("local_day")
        .agg(
            F.min_by("time", F.struct(-F.col("fleet_w"), "time")).alias("time"),
            F.max("fleet_w").alias("fleet_w"),
        )
    )
    # With the limit on the rank, every task keeps only its own top sites ahead of the shuffle.
    by_draw = Window.partitionBy("local_day").orderBy(F.desc("site_w"), "site_name")
    return (
        site_hours.join(peaks, "time")
        .withColumn("place", F.row_number().over(by_draw))
        .filter(F.col("place") <= top)
        .select(
            "local_day",
            "place",
            F.col("time").alias("hour_start"),
            "fleet_w",
            "site_name",
            "site_w",
        )
    )
