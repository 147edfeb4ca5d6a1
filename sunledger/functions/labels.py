"""Column expressions that format values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    local_day,
    local_hour,
    local_minute_of_day,
)
from sunledger.functions.tariffs import round_money

NULL_PLACEHOLDER = "—"

# A battery probe reading at or below this value is treated as disconnected.
_MIN_SHOWN_BATTERY_TEMP_C = 5


def power_label(watts: Column) -> Column:
    """Format the absolute value of integer watts, e.g. "640 W" or "1.3 kW"."""
    magnitude = F.abs(watts)
    kilowatts = F.round(magnitude.cast("decimal(20,0)") / 1000, 1)
    return F.when(magnitude >= 1000, _format_with_unit(kilowatts, " kW")).otherwise(
        _format_with_unit(magnitude, " W")
    )


def format_money(amount: Column) -> Column:
    """Format an amount in rand, e.g. "R22.50"."""
    return F.concat(F.lit("R"), round_money(amount).cast("string"))


def battery_temp_label(celsius: Column) -> Column:
    """Format a battery temperature, e.g. "23.7°C", or return a dash if the probe is missing or disconnected."""
    return F.when(
        celsius > _MIN_SHOWN_BATTERY_TEMP_C, _format_with_unit(celsius, "°C")
    ).otherwise(NULL_PLACEHOLDER)


def format_local_time(time: Column, zone: str) -> Column:
    """Format a timestamp as local 24-hour time, e.g. "05:30", or return a dash for null."""
    formatted = F.format_string(
        "%02d:%02d", local_hour(zone, time), local_minute_of_day(zone, time) % 60
    )
    return F.when(time.isNotNull(), formatted).otherwise(NULL_PLACEHOLDER)


def utc_text(time: Column) -> Column:
    """An instant like "2025-01-31 08:05:00.250000+00:00". A fraction of zero is left out."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    return F.concat(
        local_day("UTC", time).cast("string"),
        F.format_string(
            " %s:%02d",
            format_local_time(time, "UTC"),
            F.pmod(F.unix_seconds(time), F.lit(MINUTE)),
        ),
        F.when(micros > 0, F.format_string(".%06d", micros)).otherwise(""),
        F.lit("+00:00"),
    )


def _format_with_unit(value: Column, unit: str) -> Column:
    return F.concat(value.cast("string"), F.lit(unit))
