"""Energy metrics derived from inverter counters, and data quality checks on those counters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import HOUR, hours_between, local_hour, period_start
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.latest import latest_non_null, deduplicate_by_time
from sunledger.operators.sequence import with_previous
from sunledger.plans.rollups import (
    INVERTER_DAY_KEY,
    SITE_DAY_KEY,
    get_end_of_day_counters,
    with_local_day,
)
from sunledger.sources.schemas import INVERTER_KEY, MEASURES, MODBUS_VENDOR

DAILY_COUNTERS = [name for name in MEASURES if name.startswith("daily_")]

# The Modbus lifetime counter is a 16-bit register in units of 0.1 kWh, so it rolls over at this value.
_COUNTER_ROLLOVER_KWH = Decimal("6553.6")


def end_of_day_counters(readings: DataFrame, zone: str) -> DataFrame:
    """Return the serial and daily counters from the last reading with a PV counter, per inverter and local day."""
    return get_end_of_day_counters(readings, zone, ["inverter_sn", *DAILY_COUNTERS])


def hourly_energy(readings: DataFrame) -> DataFrame:
    """Compute energy consumption per inverter and clock hour from the deltas of the daily load counter.

    Each delta is assigned to the hour in which it ends. A decrease is treated as a counter reset to zero.
    """
    deduplicated = deduplicate_by_time(
        readings.filter(measures.has_valid_load_counter()),
        INVERTER_KEY,
        ["daily_load_energy"],
    )
    counter = F.col("daily_load_energy")
    previous_counter = F.col("previous.daily_load_energy")
    is_reset = counter < previous_counter
    return (
        with_previous(deduplicated, INVERTER_KEY, ["daily_load_energy"])
        .filter(F.col("previous").isNotNull())
        .groupBy(*INVERTER_KEY, period_start(HOUR).alias("hour_start"))
        .agg(
            F.sum(F.when(is_reset, counter).otherwise(counter - previous_counter))
            .cast("decimal(19,2)")
            .alias("load_kwh"),
            F.count("*").alias("steps"),
            F.count_if(is_reset).alias("restarts"),
        )
    )


def lifetime_yield(readings: DataFrame) -> DataFrame:
    """Compute each device's yield between its first and last lifetime counter values, correcting for Modbus rollovers."""
    device_key = ["site_name", "source_type", "inverter_sn"]
    counter = F.col("total_pv_energy")
    deduplicated = deduplicate_by_time(
        readings.filter(counter > 0), device_key, ["total_pv_energy"]
    )
    decrease = F.col("previous.total_pv_energy") - counter
    is_rollover = (F.col("source_type") == MODBUS_VENDOR) & (
        decrease > _COUNTER_ROLLOVER_KWH / 2
    )
    yield_kwh = (
        F.col("last_kwh")
        - F.col("first_kwh")
        + F.col("wraps") * F.lit(_COUNTER_ROLLOVER_KWH)
    )
    return (
        with_previous(deduplicated, device_key, ["total_pv_energy"])
        .groupBy(*device_key)
        .agg(
            F.min_by(counter, "time").alias("first_kwh"),
            F.max_by(counter, "time").alias("last_kwh"),
            F.count_if(is_rollover).alias("wraps"),
            F.count_if((decrease > 0) & ~is_rollover).alias("other_falls"),
        )
        .withColumn("yield_kwh", yield_kwh.cast("decimal(19,2)"))
    )


def energy_reconciliation(readings: DataFrame, zone: str) -> DataFrame:
    """Compare each inverter's daily PV counter with the trapezoidal integral of its power samples."""
    deduplicated = (
        with_local_day(readings, zone)
        .groupBy(*INVERTER_DAY_KEY, "time")
        .agg(
            F.max(measures.pv_power()).cast("double").alias("pv_w"),
            F.max(measures.clean_pv_counter()).alias("counter"),
        )
    )
    power_sample = F.when(F.col("pv_w").isNotNull(), F.struct("time", "pv_w"))
    preceding_window = (
        Window.partitionBy(*INVERTER_DAY_KEY)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_hours = hours_between("previous.time", "time")
    covered_hours = F.when(
        F.col("pv_w").isNotNull() & (gap_hours <= measures.MAX_BRIDGED_GAP_S / HOUR),
        gap_hours,
    )
    mean_kw = (F.col("pv_w") + F.col("previous.pv_w")) / 2 / 1000
    return (
        deduplicated.withColumn(
            "previous", F.last(power_sample, ignorenulls=True).over(preceding_window)
        )
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            coalesce_zero(F.sum(mean_kw * covered_hours)).alias("power_kwh"),
            coalesce_zero(F.sum(covered_hours)).alias("covered_hours"),
            latest_non_null(F.col("counter")).alias("counter_kwh"),
        )
        .withColumn("ratio", F.col("power_kwh") / F.col("counter_kwh"))
    )


def midnight_carryover(readings: DataFrame, zone: str) -> DataFrame:
    """Find site-days whose maximum import counter was carried over from the previous day by a late reset."""
    counter = F.col("daily_grid_import")
    valid_readings = with_local_day(
        readings.filter(counter.between(0, measures.MAX_DAILY_IMPORT_KWH)), zone
    )
    is_settled = local_hour(zone) >= measures.COUNTER_SETTLED_HOUR
    settled_max = (
        valid_readings.filter(is_settled)
        .groupBy(*SITE_DAY_KEY)
        .agg(F.max(counter).alias("settled_kwh"))
    )
    early_counters = (
        valid_readings.filter(~is_settled)
        .groupBy(*SITE_DAY_KEY, counter)
        .agg(F.max("time").alias("time"))
    )
    return (
        early_counters.join(settled_max, SITE_DAY_KEY)
        .filter(counter > F.col("settled_kwh"))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.max(counter).alias("reported_kwh"),
            F.max("settled_kwh").alias("settled_kwh"),
            F.max(counter - F.col("settled_kwh"))
            .cast("decimal(9,2)")
            .alias("excess_kwh"),
            F.max("time").alias("carried_until"),
        )
    )
