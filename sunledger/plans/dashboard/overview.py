"""Summary reports that combine the other reports into one row per site."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import grading, labels, measures
from sunledger.functions.clock import MINUTE, period_start, whole_seconds_between
from sunledger.functions.rounding import exact_mean, mean, coalesce_zero
from sunledger.functions.tariffs import (
    BlockTariff,
    FlatTariff,
    round_money,
    compute_savings,
)
from sunledger.operators.latest import latest_non_null, sorted_aggregate
from sunledger.operators.periods import ReportTime, filter_time_range
from sunledger.plans import rollups
from sunledger.plans.dashboard import live
from sunledger.plans.registry.roster import left_join_enabled_sites
from sunledger.sources.schemas import INVERTER_KEY

_MONTH_TOTALS = ("month_pv_kwh", "month_grid_kwh")


def site_overview(
    readings: DataFrame, sites: DataFrame, weather: DataFrame, report_time: ReportTime
) -> DataFrame:
    """Return key metrics per enabled site, with bands for state of charge, self-sufficiency and cloud cover.

    The metrics match the individual reports but need only two scans: today's power and this month's counters.
    """
    metrics = _compute_power_metrics(readings, report_time).join(
        _compute_energy_metrics(readings, report_time), "site_name", "full"
    )
    return (
        left_join_enabled_sites(sites, metrics)
        .select(
            "site_name",
            *(
                live.display_watts(name).alias(name)
                for name in live.flow_power_columns()
            ),
            live.display_level("soc", 1).alias("soc"),
            grading.is_stale(
                whole_seconds_between("last_poll", F.lit(report_time.now))
            ).alias("stale"),
            F.col("last_poll").isNotNull().alias("has_data"),
            *live.display_usage_columns(),
            *(
                rollups.round_kwh(coalesce_zero(name)).alias(name)
                for name in _MONTH_TOTALS
            ),
            coalesce_zero("peak_load").alias("peak_load"),
        )
        .join(
            weather.select("site_name", "temp_c", "cloud_cover", "description"),
            "site_name",
            "left",
        )
        .withColumns(
            {
                "soc_band": grading.soc_band(F.col("soc")),
                "self_suff_band": grading.self_sufficiency_band(F.col("self_suff")),
                "cloud_band": grading.cloud_band(F.col("cloud_cover")),
            }
        )
    )


def report_labels(
    flow: DataFrame,
    today: DataFrame,
    weather: DataFrame,
    zone: str,
    tariff: FlatTariff | BlockTariff,
) -> DataFrame:
    """Format the live metrics of each site in `flow` as display strings.

    Savings are computed from the rounded energy values so that they match the displayed numbers.
    """
    power_cols = {
        "solar": "solar_w",
        "battery": "batt_w",
        "grid": "grid_w",
        "load": "load_w",
    }
    return (
        flow.join(
            today.select("site_name", "load_kwh", "grid_kwh"), "site_name", "left"
        )
        .join(weather.select("site_name", "sunrise", "sunset"), "site_name", "left")
        .select(
            "site_name",
            *(
                labels.power_label(F.col(source_col)).alias(name)
                for name, source_col in power_cols.items()
            ),
            labels.format_money(
                compute_savings(tariff, F.col("load_kwh"), F.col("grid_kwh"))
            ).alias("savings"),
            labels.battery_temp_label(F.col("batt_temp")).alias("battery_temp"),
            labels.format_local_time(F.col("sunrise"), zone).alias("sunrise"),
            labels.format_local_time(F.col("sunset"), zone).alias("sunset"),
        )
    )


def headline_figures(
    flow: DataFrame,
    today: DataFrame,
    month: DataFrame,
    weather: DataFrame,
    status: DataFrame,
    tariff: FlatTariff | BlockTariff,
) -> DataFrame:
    """Return the dashboard metrics for each site in `flow` at its `as_of` time, with savings under `tariff`."""
    usage_cols = ["load_kwh", "grid_kwh"]
    savings = today.select(
        "site_name",
        *usage_cols,
        round_money(compute_savings(tariff, *map(F.col, usage_cols))).alias("savings"),
    )
    return (
        flow.select(
            "site_name", "as_of", *live.flow_power_columns(), "soc", "age_s", "has_data"
        )
        .join(savings, "site_name", "left")
        .join(month.select("site_name", *_MONTH_TOTALS), "site_name", "left")
        .join(
            weather.select("site_name", "last_updated", "temp_c"), "site_name", "left"
        )
        .join(
            status.select("site_name", "severity", "hours_left", "minutes_left"),
            "site_name",
            "left",
        )
    )


def _compute_power_metrics(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Compute each site's live flow and today's peak load. Live readings are duplicated into a null `minute` bucket."""
    live_start = report_time.just_after(timedelta(seconds=grading.LOOKBACK_S))
    peak_start = report_time.local(report_time.today, measures.COUNTER_SETTLED_HOUR)
    time, minute = F.col("time"), period_start(MINUTE)
    minute_buckets = F.when(time >= live_start, F.array(minute, F.lit(None))).otherwise(
        F.array(minute)
    )
    is_live = F.col("minute").isNull()
    inverter_minutes = sorted_aggregate(
        filter_time_range(
            readings, min(live_start, peak_start), report_time.now
        ).withColumn("minute", F.explode(minute_buckets)),
        [*INVERTER_KEY, "minute"],
        F.max(F.when(is_live, F.struct("time", *live.FLOW_COLUMNS))).alias("newest"),
        mean(F.when(~is_live & (time >= peak_start), F.col("load_power"))).alias(
            "mean_load"
        ),
    )
    aggs = {
        **{name: F.sum(power) for name, power in live.flow_power_columns().items()},
        "soc": exact_mean("battery_soc"),
        "last_poll": F.max("time"),
        "peak_load": F.sum("mean_load"),
    }
    return (
        inverter_minutes.select("site_name", "minute", "mean_load", "newest.*")
        .groupBy("site_name", "minute")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .groupBy("site_name")
        .agg(*(F.max(name).alias(name) for name in aggs))
    )


def _compute_energy_metrics(readings: DataFrame, report_time: ReportTime) -> DataFrame:
    """Compute each site's usage today and month-to-date totals from a single aggregation by inverter and day."""
    has_valid_usage_today = (
        F.col("local_day") == report_time.today
    ) & rollups.has_valid_usage_counter(report_time.zone)
    inverter_days = sorted_aggregate(
        rollups.with_local_day(report_time.month_so_far(readings), report_time.zone),
        rollups.INVERTER_DAY_KEY,
        F.max(
            F.when(has_valid_usage_today, F.struct("time", *rollups.USAGE_COUNTERS))
        ).alias("usage"),
        latest_non_null(measures.clean_pv_counter()).alias("day_pv"),
        F.max(measures.clean_import_counter()).alias("day_grid"),
    )
    return (
        inverter_days.select(*rollups.SITE_DAY_KEY, "day_pv", "day_grid", "usage.*")
        .groupBy(*rollups.SITE_DAY_KEY)
        .agg(
            *rollups.usage_aggs(),
            F.sum("day_pv").alias("month_pv_kwh"),
            F.max("day_grid").alias("month_grid_kwh"),
        )
        .groupBy("site_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("load_kwh", "grid_kwh", "pv_kwh", *_MONTH_TOTALS)
            )
        )
    )
