"""Decode and validate weather fetches (one JSON response per attempt), throttled to one per site per interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sunledger.functions import loose_json
from sunledger.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    parse_local_time,
    period_start,
    add_seconds,
)
from sunledger.operators.spacing import throttle_events
from sunledger.plans.ingest import verdicts
from sunledger.plans.registry.roster import located_sites
from sunledger.sources import schemas

MIN_FETCH_INTERVAL_S = 900

# Maps each output column to its source field in the response's `current` object.
_CURRENT_FIELDS = {
    "temp_c": "temperature_2m",
    "feels_like_c": "apparent_temperature",
    "cloud_cover": "cloud_cover",
    "precipitation": "precipitation",
    "wind_speed": "wind_speed_10m",
    "wind_direction": "wind_direction_10m",
    "humidity": "relative_humidity_2m",
    "weather_code": "weather_code",
    "uv_index": "uv_index",
    "solar_rad": "shortwave_radiation",
    "is_day": "is_day",
}


def decode_fetches(fetches: DataFrame, zone: str) -> DataFrame:
    """Add the weather columns, with all numbers as doubles, and a `decodes` flag for successful decoding.

    A non-null, non-numeric value makes the fetch undecodable; an invalid sunrise or sunset just becomes null.
    This transformation is stateless, so it supports streaming. It does not deduplicate redelivered fetches.
    """
    body = F.when(loose_json.is_http_success(F.col("status")), F.col("body"))
    text_columns = {
        **{
            name: loose_json.get_string("document", f"current.{field}")
            for name, field in _CURRENT_FIELDS.items()
        },
        **{
            name: loose_json.get_string("document", f"daily.{name}[0]")
            for name in ("sunrise", "sunset")
        },
    }
    all_numeric = " AND ".join(
        f"({name}_text IS NULL OR {name} IS NOT NULL)" for name in _CURRENT_FIELDS
    )
    return (
        loose_json.parse_json_objects(fetches, {"document": body})
        .withColumns({f"{name}_text": text for name, text in text_columns.items()})
        .withColumns(
            {name: loose_json.to_number(f"{name}_text") for name in _CURRENT_FIELDS}
        )
        .withColumns(
            {
                "decodes": F.expr(f"document IS NOT NULL AND {all_numeric}"),
                "is_day": F.coalesce(F.abs("is_day") >= 1, F.lit(False)),
                "sunrise": parse_local_time(F.col("sunrise_text"), zone),
                "sunset": parse_local_time(F.col("sunset_text"), zone),
            }
        )
        .drop("document", *(f"{name}_text" for name in text_columns))
    )


def decoded_once(fetches: DataFrame, zone: str) -> DataFrame:
    """Decode and deduplicate fetches. Decoding comes first to avoid shuffling JSON text."""
    decoded = decode_fetches(fetches, zone).select(
        "fetch_id", *schemas.WEATHER.names, "decodes"
    )
    return decoded.dropDuplicates(["fetch_id"])


def extract_weather_values(fetches: DataFrame, zone: str) -> DataFrame:
    """Return the unrounded values of each distinct decodable fetch. Integers are truncated, or null beyond 64 bits."""
    integer_columns = [
        column.name
        for column in schemas.WEATHER
        if isinstance(column.dataType, IntegerType)
    ]
    decoded = decoded_once(fetches, zone).filter("decodes").drop("decodes")
    return decoded.withColumns(
        {name: F.col(name).try_cast("long") for name in integer_columns}
    )


def throttle_fetches(
    decoded: DataFrame,
    previously_accepted: DataFrame,
    interval_s: int = MIN_FETCH_INTERVAL_S,
) -> DataFrame:
    """Return the `site_name`, `time` and `fetch_id` of the fetches to accept.

    In time and id order, a decodable fetch is accepted if it is at least `interval_s` from every accepted fetch for
    its site. This includes both earlier and later `previously_accepted` fetches, so late data can still fill a gap.
    """
    site_time_keys = ["site_name", "time"]
    bucket = period_start(interval_s)
    nearby_buckets = F.explode(
        F.array(*(add_seconds(bucket, offset * interval_s) for offset in (-1, 0, 1)))
    )
    accepted_by_bucket = previously_accepted.select(
        F.struct(*site_time_keys).alias("taken"), nearby_buckets.alias("slot")
    )
    is_too_close = (
        (F.col("site_name") == F.col("taken.site_name"))
        & (bucket == F.col("slot"))
        & (F.abs(micros_between("taken.time", "time")) < interval_s * MICROS_PER_SECOND)
    )
    candidates = decoded.filter("decodes").dropna(subset=site_time_keys)
    eligible = candidates.join(accepted_by_bucket, is_too_close, "left_anti")
    # Eligibility depends only on site and time, so fetches at a retained timestamp need no second anti join.
    return (
        candidates.join(
            throttle_events(eligible, schemas.SITE_KEY, interval_s), site_time_keys
        )
        .groupBy(*site_time_keys)
        .agg(F.min("fetch_id").alias("fetch_id"))
    )


def with_accepted_flag(decoded: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add an `is_accepted` flag indicating whether each fetch's id is in `accepted`."""
    flags = accepted.select("fetch_id", F.lit(True).alias("is_accepted"))
    return decoded.join(flags, "fetch_id", "left").fillna(False, "is_accepted")


def get_weather_sites(sites: DataFrame) -> DataFrame:
    """Return the names of sites with a location, for which weather is stored."""
    return located_sites(sites).select("site_name", F.lit(True).alias("is_located"))


def validate_fetches(flagged_fetches: DataFrame, weather_sites: DataFrame) -> DataFrame:
    """Return one weather row per fetch, with a rejection `reason` if it is invalid or throttled."""
    rejection_reason = (
        F.when(F.col("is_located").isNull(), verdicts.NOT_REGISTERED)
        .when(~F.col("decodes"), verdicts.UNDECODABLE)
        .when(~F.col("is_accepted") & F.col("time").isNotNull(), verdicts.TOO_SOON)
    )
    return verdicts.validate_rows(
        flagged_fetches.join(weather_sites, "site_name", "left"),
        schemas.WEATHER,
        "fetch_id",
        rejection_reason,
    )
