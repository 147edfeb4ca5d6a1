"""PV power readings enriched with weather observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import HOUR, add_seconds
from sunledger.operators.asof import asof_join
from sunledger.plans.dashboard.weather import with_weather_labels
from sunledger.sources.schemas import INVERTER_KEY, SITE_KEY

# Column order determines how ties between observations with the same timestamp are broken.
_WEATHER_COLUMNS = ["temp_c", "cloud_cover", "weather_code", "solar_rad"]

_MAX_WEATHER_AGE_S = HOUR


def readings_with_weather(
    readings: DataFrame, weather: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """As-of join each reading's PV power and the extra columns in `also` to its site's latest weather, with no age limit."""
    pv_readings = readings.select(
        "time", *INVERTER_KEY, measures.pv_power().alias("pv_w"), *also
    )
    return asof_join(
        pv_readings, weather, SITE_KEY, _WEATHER_COLUMNS, "weather"
    ).select(
        *pv_readings.columns,
        F.col("weather.time").alias("weather_time"),
        *(f"weather.{name}" for name in _WEATHER_COLUMNS),
    )


def has_fresh_weather() -> Column:
    """Return whether the joined weather observation is recent enough to apply to the reading."""
    return F.col("time") <= add_seconds("weather_time", _MAX_WEATHER_AGE_S)


def is_daylight_sample() -> Column:
    """Return whether a `readings_with_weather` row has fresh weather, positive solar radiation and non-null PV power."""
    return has_fresh_weather() & (F.col("solar_rad") > 0) & F.col("pv_w").isNotNull()


def yield_by_condition(
    enriched_readings: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Compute mean PV power per site and weather condition, and its ratio to the site's mean across all conditions."""
    daylight_samples = enriched_readings.filter(is_daylight_sample()).withColumn(
        "readings", F.lit(1)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("readings", "pv_w", "solar_rad")]
    site_window = Window.partitionBy("site_name")
    mean_pv = F.col("pv_w").cast("double") / F.col("readings")
    site_mean_pv = F.sum("pv_w").over(site_window).cast("double") / F.sum(
        "readings"
    ).over(site_window)
    return (
        with_weather_labels(
            daylight_samples.groupBy("site_name", "weather_code").agg(*sum_exprs),
            weather_codes,
        )
        .groupBy("site_name", "description")
        .agg(*sum_exprs)
        .select(
            "site_name",
            "description",
            "readings",
            mean_pv.alias("mean_pv_w"),
            (F.col("solar_rad").cast("double") / F.col("readings")).alias("mean_rad"),
            F.try_divide(mean_pv, site_mean_pv).alias("relative_yield"),
        )
    )
