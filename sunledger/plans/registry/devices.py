"""Reconcile reporting devices against the registry and track their serial number history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import add_seconds
from sunledger.functions.grading import LOOKBACK_S
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.periods import ReportTime
from sunledger.operators.sequence import with_row_number, find_runs, with_previous
from sunledger.plans.registry.roster import is_placeholder
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.schemas import INVERTER_KEY

_DEVICE_KEY = ["site_name", "inverter_sn"]


def reconcile_registry(
    sites: DataFrame, readings: DataFrame, report_time: ReportTime
) -> DataFrame:
    """Return the status and reading count of each site's serials found in the registry or in the readings."""
    registered = (
        sites.select(
            "site_name",
            F.explode(F.array_distinct("inverters.inverter_sn")).alias("inverter_sn"),
        )
        .dropna()
        .withColumn("is_listed", F.lit(True))
    )
    observed = readings.groupBy(*_DEVICE_KEY).agg(
        F.count("*").alias("readings"), F.max("time").alias("last_time")
    )
    status = (
        F.when(F.col("enabled").isNull(), "unknown_site")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(~F.col("enabled"), "disabled")
        .when(is_placeholder(F.col("inverter_sn")), "unconfirmed")
        .when(F.col("last_time").isNull(), "never_seen")
        .when(add_seconds("last_time", LOOKBACK_S) <= F.lit(report_time.now), "silent")
        .otherwise("reporting")
    )
    return (
        registered.join(observed, _DEVICE_KEY, "full")
        .join(sites.select("site_name", "enabled"), "site_name", "left")
        .select(
            *_DEVICE_KEY,
            status.alias("status"),
            coalesce_zero("readings").alias("readings"),
            "last_time",
        )
    )


def build_inverter_serial_history(readings: DataFrame) -> DataFrame:
    """Return the periods in which each inverter position reported the same serial. A new serial marks a replacement."""
    serial_runs = find_runs(
        readings, INVERTER_KEY, ["inverter_sn"], greatest_in=["inverter_sn"]
    )
    periods = checkpoint_to_shared_folder(
        serial_runs.withColumnRenamed("started_at", "time")
    )
    return with_previous(
        with_row_number(periods, INVERTER_KEY, "period"), INVERTER_KEY, ["inverter_sn"]
    ).select(
        *INVERTER_KEY,
        F.col("period").cast("int"),
        "inverter_sn",
        F.col("previous.inverter_sn").alias("previous_sn"),
        F.col("time").alias("first_time"),
        F.col("ended_at").alias("last_time"),
        "points",
    )
