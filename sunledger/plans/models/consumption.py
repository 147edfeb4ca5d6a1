"""Load profile clustering and load forecasting per site."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, local_hour, local_to_utc
from sunledger.functions.measures import UINT16_MAX
from sunledger.functions.rounding import round_float_noise
from sunledger.operators.kmeans import run_kmeans
from sunledger.operators.periods import ReportTime, filter_time_range
from sunledger.plans.rollups import build_site_series, with_local_day
from sunledger.session import checkpoint_to_shared_folder

_NUM_CLUSTERS = 4
_HOURS_PER_DAY = 24

# A past day's forecast weight decays exponentially with this half-life, from the maximum weight down to 1.
_HALF_LIFE_DAYS = 28
_MAX_RECENCY_WEIGHT = 1024


def load_profile_clusters(readings: DataFrame, zone: str) -> DataFrame:
    """Return each site's hourly load profile, normalised by its mean, and its assignment to one of four clusters.

    K-means is initialised with the quarter of the day in which each site's load is highest.
    """
    load = F.col("load_power")
    hourly_means = (
        readings.filter((load > 0) & (load < UINT16_MAX))
        .groupBy("site_name", local_hour(zone).alias("hour"))
        .agg((F.sum(load).cast("double") / F.count("*")).alias("mean_w"))
        .groupBy("site_name")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("hour", "mean_w")))
            ).alias("means")
        )
        .withColumn("average", _array_sum(F.map_values("means")) / F.size("means"))
    )
    profile_sql = f"transform(sequence(0, {_HOURS_PER_DAY - 1}), hour -> coalesce(try_element_at(means, hour) / average, 1D))"
    profiles = checkpoint_to_shared_folder(
        hourly_means.selectExpr("site_name", f"{profile_sql} AS profile")
    )
    width = _HOURS_PER_DAY // _NUM_CLUSTERS
    quarter_totals = F.array(
        *(
            _array_sum(F.slice("profile", start + 1, width))
            for start in range(0, _HOURS_PER_DAY, width)
        )
    )
    return run_kmeans(
        profiles,
        "profile",
        F.array_position(quarter_totals, F.array_max(quarter_totals)) - 1,
        _NUM_CLUSTERS,
    )


def hourly_load(readings: DataFrame, zone: str) -> DataFrame:
    """Return each site's hourly `load_w`, with the `local_day` and local `hour`."""
    load = F.col("load_power")
    hourly_series = build_site_series(
        readings.filter(load < UINT16_MAX), {"load_w": load}, period_s=HOUR
    )
    return with_local_day(hourly_series, zone).withColumn("hour", local_hour(zone))


def fit_daily_profile(history: DataFrame, first_day: date) -> DataFrame:
    """Compute `forecast_w` from `first_day` onwards per site and hour of day, with the latest load as `baseline_w`.

    The forecast is the recency-weighted trimean of that hour's historical loads. Unlike a mean, the
    median and quartiles are robust to occasional load spikes.
    """
    age_days = F.datediff(F.lit(first_day), "local_day")
    weight = F.greatest(
        F.ceil(_MAX_RECENCY_WEIGHT * F.pow(0.5, age_days / _HALF_LIFE_DAYS)), F.lit(1)
    )
    return (
        history.groupBy("site_name", "hour")
        .agg(
            F.max_by("load_w", "time").alias("baseline_w"),
            F.percentile(
                round_float_noise(F.col("load_w")), [0.25, 0.5, 0.75], weight
            ).alias("quartiles"),
        )
        .withColumn(
            "forecast_w",
            F.expr(
                "greatest((quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4, 0D)"
            ),
        )
        .drop("quartiles")
    )


def load_forecast(
    readings: DataFrame, report_time: ReportTime, days: int = 3
) -> DataFrame:
    """Backtest hourly forecasts against actual load for the `days` before today, training on earlier days."""
    first_day = report_time.today - timedelta(days=days)
    cutoff = report_time.local(first_day)
    epsilon = timedelta.resolution
    profile = fit_daily_profile(
        hourly_load(
            filter_time_range(readings, last=cutoff - epsilon), report_time.zone
        ),
        first_day,
    )
    actual = hourly_load(
        filter_time_range(
            readings, cutoff, report_time.local(report_time.today) - epsilon
        ),
        report_time.zone,
    )
    return actual.join(profile, ["site_name", "hour"]).selectExpr(
        "site_name",
        "time AS hour_start",
        "load_w AS actual_w",
        "baseline_w",
        "forecast_w",
    )


def load_outlook(
    readings: DataFrame, report_time: ReportTime, days: int = 3
) -> DataFrame:
    """Forecast each site's hourly load for the `days` after today, omitting hours of the day with no history."""
    history = hourly_load(
        filter_time_range(
            readings, last=report_time.local(report_time.today) - timedelta.resolution
        ),
        report_time.zone,
    )
    first_day = report_time.today + timedelta(days=1)
    return (
        fit_daily_profile(history, first_day)
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.lit(first_day), F.lit(report_time.today + timedelta(days=days))
                )
            ),
        )
        .select(
            "site_name",
            local_to_utc(report_time.zone, "day", F.col("hour")).alias("hour_start"),
            "forecast_w",
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
