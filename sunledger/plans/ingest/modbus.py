"""Decode and validate Modbus polls: 16-bit register words read through a dongle registered to an inverter."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.plans.ingest import verdicts
from sunledger.plans.registry.roster import get_confirmed_inverters
from sunledger.sources import schemas

# Register encoding. Signed words are two's complement. Temperatures are stored with an offset, and
# the values just below it are sentinels meaning that the sensor has no reading.
_WORD_VALUES = 65536
_MAX_INT16 = 32767
_TEMPERATURE_OFFSET = 1000
_MIN_SENTINEL = 901

_METADATA_COLUMNS = ["poll_id", "time", "dongle_serial", "poll_duration_ms"]
_IDENTITY_COLUMNS = ["site_name", "source_type", "inverter_name", "inverter_sn"]


class Register(NamedTuple):
    """The register address and encoding of one measure."""

    measure: str
    address: int
    factor: Decimal
    is_signed: bool
    is_temperature: bool


def load_registers(register_map: DataFrame) -> list[Register]:
    """Collect the register map to the driver for the decoder. Its size is bounded at one row per measure."""
    rows = register_map.select(*Register._fields).take(len(schemas.MEASURES) + 1)
    registers = sorted(Register(*row) for row in rows)
    names = [register.measure for register in registers]
    if len(set(names)) < len(names) or not set(names) <= set(schemas.MEASURES):
        raise ValueError(
            f"The register map must name distinct measures of the readings table, not {names}"
        )
    return registers


def decode_polls(polls: DataFrame, registers: Sequence[Register]) -> DataFrame:
    """Return one row per distinct poll with a column per measure. A poll succeeds if every register was read.

    Words are looked up by array index to avoid an explode and pivot.
    """
    word_exprs = [
        f"get(words, {_address_index_sql(register.address)}) AS {register.measure}"
        for register in registers
    ]
    all_read = (
        " AND ".join(f"{register.measure} IS NOT NULL" for register in registers)
        or "true"
    )
    value_exprs = [
        f"{_value(register)} AS {register.measure}" for register in registers
    ]
    words = _deduplicate_polls(polls).selectExpr(*_METADATA_COLUMNS, *word_exprs)
    return words.selectExpr(
        *_METADATA_COLUMNS, f"{all_read} AS poll_success", *value_exprs
    )


def get_dongle_identities(sites: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the named, confirmed inverters for each dongle. A dongle may be registered at multiple sites."""
    inverters = get_confirmed_inverters(sites).dropna(
        subset=["dongle_serial", "inverter_name"]
    )
    return inverters.select(
        "dongle_serial", *_IDENTITY_COLUMNS, *extra_columns
    ).distinct()


def judge_polls(
    polls: DataFrame, identities: DataFrame, registers: Sequence[Register]
) -> DataFrame:
    """Return a validated reading per distinct poll and matching inverter, or one rejected row if none matches."""
    with_identities = decode_polls(polls, registers).join(
        identities, "dongle_serial", "left"
    )
    rejection_reason = F.when(F.col("site_name").isNull(), verdicts.NOT_REGISTERED)
    return verdicts.validate_rows(
        with_identities, schemas.READINGS, "poll_id", rejection_reason
    )


def register_health(polls: DataFrame, registers: Sequence[Register]) -> DataFrame:
    """Count missing, failed and sentinel register reads per dongle and measure."""
    register_structs = ", ".join(
        f"struct('{register.measure}', {register.address}L, {register.is_temperature})"
        for register in registers
    )
    expected_registers = F.expr(f"array({register_structs})").cast(
        "array<struct<measure:string,address:long,is_temperature:boolean>>"
    )
    is_missing = ~F.coalesce(F.col("index") >= 0, F.lit(False))
    word = F.get("words", "index")
    is_sentinel = F.col("is_temperature") & word.between(
        _MIN_SENTINEL, _TEMPERATURE_OFFSET
    )
    return (
        _deduplicate_polls(polls)
        .select("*", F.inline(expected_registers))
        .withColumn("index", F.expr(_address_index_sql("address")))
        .groupBy("dongle_serial", "measure")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(~is_missing & word.isNull()).alias("failed"),
            F.count_if(is_sentinel).alias("sentinels"),
            F.max(F.when(word.isNotNull() & ~is_sentinel, F.col("time"))).alias(
                "last_good"
            ),
        )
    )


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, splitting their registers into two flat arrays that are much cheaper to shuffle and search."""
    array_exprs = ["registers.address AS addresses", "registers.raw AS words"]
    return polls.selectExpr(*_METADATA_COLUMNS, *array_exprs).dropDuplicates(
        ["poll_id"]
    )


def _address_index_sql(address: int | str) -> str:
    """Build SQL for the first zero-based index of an address in `addresses`, or -1 or null if it is absent."""
    return f"int(array_position(addresses, try_cast({address} AS INT))) - 1"


def _value(register: Register) -> str:
    """Build SQL that decodes the raw word in a measure's column into its value."""
    word = register.measure
    if register.is_signed:
        word = f"if({word} > {_MAX_INT16}, {word} - {_WORD_VALUES}, {word})"
    if register.is_temperature:
        word = f"if({word} >= {_MIN_SENTINEL}, greatest({word} - {_TEMPERATURE_OFFSET}, 0), {word})"
    value = f"{word} * {register.factor}"
    # A battery without a temperature probe reads as exactly 0.
    return f"nullif({value}, 0)" if register.measure == "battery_temp" else value
