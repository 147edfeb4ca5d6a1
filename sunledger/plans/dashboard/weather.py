"""Reports for the dashboard's weather panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, MINUTE, whole_seconds_between
from sunledger.operators.latest import get_latest_row_per_key
from sunledger.sources import schemas

_OBSERVATION_COLUMNS = schemas.drop_fields(schemas.WEATHER, "time", "site_name").names

# Fallback icon and text for a null weather code, and for a code missing from the lookup table.
_UNKNOWN_ICON, _UNKNOWN_TEXT = "❓", "Unknown"
_UNLISTED_ICON = "🌡️"
_UNLISTED_PREFIX = "Code "


def with_weather_labels(rows: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Add the `emoji` and `description` for each row's `weather_code`, taken verbatim from the lookup table."""
    code = F.col("weather_code")
    fallback_icon = F.when(code.isNull(), _UNKNOWN_ICON).otherwise(_UNLISTED_ICON)
    unlisted_text = F.concat(F.lit(_UNLISTED_PREFIX), code.cast("string"))
    return rows.join(weather_codes, "weather_code", "left").select(
        *rows.columns,
        F.coalesce("emoji", fallback_icon).alias("emoji"),
        F.coalesce("description", unlisted_text, F.lit(_UNKNOWN_TEXT)).alias(
            "description"
        ),
    )


def newest_observations(weather: DataFrame) -> DataFrame:
    """Return each site's latest weather observation regardless of age, with `time` renamed to `last_updated`."""
    return get_latest_row_per_key(
        weather, schemas.SITE_KEY, _OBSERVATION_COLUMNS
    ).withColumnRenamed("time", "last_updated")


def latest_weather(weather: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Return each site's latest weather observation with its icon and description."""
    return with_weather_labels(newest_observations(weather), weather_codes)


def is_before_sunrise() -> Column:
    """Return whether `time` is at night and before `sunrise`.

    An observation only has the sunrise for its own date, so this is true after midnight but not in the evening.
    """
    return ~F.coalesce("is_day", F.lit(False)) & (F.col("sunrise") > F.col("time"))


def time_to_sunrise() -> dict[str, Column]:
    """Split the interval from `time` to `sunrise` into whole `hours_left` and remaining `minutes_left`."""
    seconds = whole_seconds_between("time", "sunrise")
    return {
        "hours_left": F.floor(seconds / HOUR),
        "minutes_left": (seconds % HOUR / MINUTE).cast("int"),
    }


def sunrise_countdown(weather: DataFrame) -> DataFrame:
    """Compute the hours and minutes until sunrise for each night-time observation."""
    pre_sunrise = (
        weather.filter(is_before_sunrise())
        .groupBy("site_name", "time")
        .agg(F.min("sunrise").alias("sunrise"))
    )
    return pre_sunrise.withColumns(time_to_sunrise())
