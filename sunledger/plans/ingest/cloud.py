"""Map cloud polls to inverters and validate them as readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.plans.ingest import verdicts
from sunledger.plans.ingest.cloud_payloads import OK, decode_polls
from sunledger.plans.registry.roster import filter_enabled_sites
from sunledger.sources import schemas

DEVICE_KEYS = ["site_name", "inverter_sn"]

# Temperatures require extra requests, so they are fetched only on every Nth poll.
TEMPERATURE_SAMPLE_INTERVAL = 5

_TEMPERATURE_COLUMNS = ["dc_temp", "inverter_temp"]
_CLAMP_METER_COLUMNS = ["ct_power", "ct_load_power"]
_REALTIME_MEASURES = [
    name
    for name in schemas.MEASURES
    if name not in _TEMPERATURE_COLUMNS + _CLAMP_METER_COLUMNS
]
_METADATA_COLUMNS = ["poll_id", "time", *DEVICE_KEYS, "poll_duration_ms"]
_VALIDATION_COLUMNS = (
    *_METADATA_COLUMNS,
    "outcome",
    "poll_success",
    *_REALTIME_MEASURES,
    *_TEMPERATURE_COLUMNS,
)


def is_usable() -> Column:
    """Return whether all of a decoded poll's realtime calls succeeded."""
    return F.col("outcome") == OK


def is_sampled(
    poll_number: Column, interval: int = TEMPERATURE_SAMPLE_INTERVAL
) -> Column:
    """Return whether a poll is its inverter's first, or a multiple of `interval` polls after the first."""
    return (poll_number - 1) % interval == 0


def decoded_once(
    polls: DataFrame, columns: Sequence[str] = _VALIDATION_COLUMNS
) -> DataFrame:
    """Decode polls, select `columns` and deduplicate by `poll_id`. Deduplicating last avoids shuffling raw JSON."""
    return decode_polls(polls).selectExpr(*columns).dropDuplicates(["poll_id"])


def triage_polls(polls: DataFrame) -> DataFrame:
    """Return each distinct poll's outcome: whether it is usable and, if not, its first error and the failed endpoint."""
    return decoded_once(
        polls,
        ["poll_id", "outcome", "failed_endpoint", "null_payloads", "poll_success"],
    )


def normalise_polls(polls: DataFrame) -> DataFrame:
    """Return the unrounded realtime measures of each distinct usable poll."""
    return (
        decoded_once(polls, ["poll_id", "outcome", *_REALTIME_MEASURES])
        .filter(is_usable())
        .drop("outcome")
    )


def extract_history_temperatures(polls: DataFrame) -> DataFrame:
    """Extract the current temperatures from each distinct poll that includes history responses."""
    decoded = decoded_once(polls, ["poll_id", "has_history", *_TEMPERATURE_COLUMNS])
    return decoded.filter("has_history").drop("has_history")


def discover_inverters(sites: DataFrame, plants: DataFrame) -> DataFrame:
    """List the inverters of each enabled cloud site, named by their position.

    A site uses its configured plant, or else the first one its account lists. Serials come from the plant,
    falling back to the registry only if the plant has none. A site without a plant has no inverters.
    """
    first_plants = plants.groupBy("site_name").agg(
        F.min_by("plant_id", "list_position").alias("first_plant")
    )
    serials = F.transform(
        "inverters",
        lambda inverter: F.coalesce(
            _empty_to_null(inverter["sn"]), inverter["serial_num"]
        ),
    )
    plant_serials = plants.groupBy("site_name", "plant_id").agg(
        F.min_by(_remove_empty_strings(serials), "list_position").alias("plant_serials")
    )
    has_plant_serials = F.size("plant_serials") > 0
    resolved_serials = F.when(has_plant_serials, F.col("plant_serials")).otherwise(
        _remove_empty_strings(F.col("inverters.inverter_sn"))
    )
    position = F.col("index") + 1
    return (
        filter_enabled_sites(sites, schemas.CLOUD_VENDOR)
        .join(first_plants, "site_name", "left")
        .withColumn(
            "plant_id",
            F.coalesce(_empty_to_null(F.col("sunsynk_plant_id")), "first_plant"),
        )
        .filter(F.col("plant_id").isNotNull())
        .join(plant_serials, ["site_name", "plant_id"], "left")
        .select("*", F.posexplode(resolved_serials).alias("index", "inverter_sn"))
        .select(
            "site_name",
            position.alias("position"),
            F.concat(F.lit("Inverter_"), position.cast("string")).alias(
                "inverter_name"
            ),
            "inverter_sn",
            "plant_id",
            F.when(has_plant_serials, "plant").otherwise("registry").alias("origin"),
        )
    )


def get_inverter_names(sites: DataFrame, plants: DataFrame) -> DataFrame:
    """Map each discovered serial to its stored inverter name, using the first position if the serial is repeated."""
    first_inverter_name = F.min_by("inverter_name", "position").alias("inverter_name")
    return (
        discover_inverters(sites, plants).groupBy(*DEVICE_KEYS).agg(first_inverter_name)
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Return one validated reading per decoded poll. Expects `inverter_name` and `poll_number` columns, both nullable.

    Only sampled polls keep their temperatures.
    """
    is_temperature_sample = is_sampled(F.col("poll_number"))
    readings = polls.withColumns(
        {
            "source_type": F.lit(schemas.CLOUD_VENDOR),
            **{
                name: F.when(is_temperature_sample, F.col(name))
                for name in _TEMPERATURE_COLUMNS
            },
        }
    )
    rejection_reason = F.when(
        F.col("inverter_name").isNull(), verdicts.NOT_REGISTERED
    ).when(~is_usable(), verdicts.UNDECODABLE)
    return verdicts.validate_rows(
        readings, schemas.READINGS, "poll_id", rejection_reason
    )


def _empty_to_null(column: Column) -> Column:
    return F.when(column != "", column)


def _remove_empty_strings(values: Column) -> Column:
    return F.filter(values, lambda value: value != "")
