"""Polling reliability, latency and site availability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    EPOCH,
    MICROS_PER_SECOND,
    local_day,
    local_to_utc,
    period_start,
    add_seconds,
)
from sunledger.functions.grading import STALE_AFTER_S
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.periods import TimeRange, get_time_range
from sunledger.plans.registry.roster import filter_enabled_sites
from sunledger.plans.rollups import ALL, INVERTER_DAY_KEY, SITE_DAY_KEY, with_local_day

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# 2^14 HyperLogLog buckets give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def poll_reliability(readings: DataFrame, zone: str) -> DataFrame:
    """Summarize poll count, failures, longest failure streak and poll latency per inverter and local day."""
    polls = (
        with_local_day(readings, zone)
        .groupBy(*INVERTER_DAY_KEY, "time")
        .agg(
            F.every("poll_success").alias("succeeded"),
            F.max("poll_duration_ms").alias("duration"),
        )
    )
    day_window = Window.partitionBy(*INVERTER_DAY_KEY).orderBy("time")
    last_success_number = F.max(F.when(F.col("succeeded"), F.col("number"))).over(
        day_window
    )
    return (
        polls.withColumn("number", F.row_number().over(day_window))
        .withColumn("streak", F.col("number") - coalesce_zero(last_success_number))
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            F.count("*").alias("polls"),
            F.count_if(~F.col("succeeded")).alias("failed"),
            F.max("streak").cast("long").alias("longest_streak"),
            F.avg("duration").alias("mean_ms"),
            F.max("duration").alias("max_ms"),
        )
    )


def poll_latency_percentiles(readings: DataFrame, zone: str) -> DataFrame:
    """Estimate median and tail poll latency per vendor, by local day and overall, using mergeable quantile sketches."""
    timed_polls = readings.dropna(subset="poll_duration_ms").withColumn(
        "day", local_day(zone)
    )
    return (
        timed_polls.groupingSets(
            [["source_type", "day"], ["source_type"]], "source_type", "day"
        )
        .agg(
            F.count("*").alias("polls"),
            F.percentile_approx(
                "poll_duration_ms",
                list(_LATENCY_QUANTILES.values()),
                _PERCENTILE_ACCURACY,
            ).alias("levels"),
            F.max("poll_duration_ms").alias("max_ms"),
        )
        .select(
            "source_type",
            F.coalesce(F.col("day").cast("string"), F.lit(ALL)).alias("day"),
            "polls",
            *(
                F.col("levels")[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
            "max_ms",
        )
    )


def active_inverter_counts(readings: DataFrame, zone: str) -> DataFrame:
    """Estimate the number of distinct serials with a successful poll per day, per trailing week and to date.

    The readings are scanned once to build a daily HyperLogLog sketch, so the windows process only one row per day.
    """
    date_window = Window.orderBy(F.unix_date("local_day"))
    windows = {
        "day_inverters": date_window.rangeBetween(0, 0),
        "week_inverters": date_window.rangeBetween(-6, 0),
        "total_inverters": date_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    # Hash the serial first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("inverter_sn"), _SKETCH_BITS)
    return (
        with_local_day(readings.filter("poll_success"), zone)
        .groupBy("local_day")
        .agg(F.count("*").alias("readings"), sketch.alias("serials"))
        .select(
            "local_day",
            "readings",
            *(
                F.hll_sketch_estimate(F.hll_union_agg("serials").over(window)).alias(
                    name
                )
                for name, window in windows.items()
            ),
        )
    )


def get_contact_intervals(readings: DataFrame) -> DataFrame:
    """Reduce each site's readings to the first (`time`) and last (`last_time`) timestamp per `STALE_AFTER_S` bucket.

    A gap long enough to make a site stale cannot fit inside one bucket, so this preserves every relevant
    gap in a few hundred rows per day, regardless of how many inverters the site has.
    """
    buckets = readings.groupBy("site_name", period_start(STALE_AFTER_S).alias("period"))
    return buckets.agg(
        F.min("time").alias("time"), F.max("time").alias("last_time")
    ).drop("period")


def site_availability(readings: DataFrame, sites: DataFrame, zone: str) -> DataFrame:
    """Compute the seconds with fresh data and the longest gap for each enabled site and day in the readings' time range."""
    time_range = get_time_range(readings)
    range_start, range_end = map(F.lit, time_range or TimeRange(EPOCH, EPOCH))
    day_start = F.unix_micros(F.greatest(local_to_utc(zone, "local_day"), range_start))
    day_end = F.unix_micros(
        F.least(local_to_utc(zone, F.date_add("local_day", 1)), range_end)
    )
    fresh_until = F.least(add_seconds("last_time", STALE_AFTER_S), range_end)
    covered_until = F.coalesce(
        F.lag("ends").over(Window.partitionBy(*SITE_DAY_KEY).orderBy("time")), day_start
    )
    daily_freshness = (
        get_contact_intervals(readings.filter("poll_success"))
        .withColumn(
            "local_day",
            F.explode(
                F.array_distinct(F.array(local_day(zone), local_day(zone, fresh_until)))
            ),
        )
        .withColumns(
            {
                "begins": F.unix_micros("time"),
                "ends": F.least(F.unix_micros(fresh_until), day_end),
            }
        )
        .withColumn("covered_until", covered_until)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.sum(F.col("ends") - F.greatest("begins", "covered_until")).alias("fresh"),
            F.max(F.col("begins") - F.col("covered_until")).alias("inner_gap"),
            F.max("ends").alias("last_fresh"),
        )
    )
    all_days = F.when(
        F.lit(time_range is not None),
        F.sequence(local_day(zone, range_start), local_day(zone, range_end)),
    )
    return (
        filter_enabled_sites(sites)
        .select("site_name", F.explode(all_days).alias("local_day"))
        .join(daily_freshness, SITE_DAY_KEY, "left")
        .select(
            *SITE_DAY_KEY,
            _micros_to_seconds(day_end - day_start).alias("observed_s"),
            _micros_to_seconds(coalesce_zero("fresh")).alias("fresh_s"),
            _micros_to_seconds(
                F.greatest("inner_gap", day_end - F.coalesce("last_fresh", day_start))
            ).alias("longest_gap_s"),
        )
    )


def _micros_to_seconds(micros: Column) -> Column:
    return (micros.cast("decimal(18,0)") / MICROS_PER_SECOND).cast("decimal(11,6)")
