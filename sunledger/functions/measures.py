"""Derived measures and valid sensor ranges for readings.

Invalid values are set to null, so aggregates skip them without dropping the rest of the reading.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR

# Plausibility limits. Out-of-range values are sentinels or register spikes, not measurements.
MAX_ELECTRONICS_TEMP_C = 100
MAX_DAILY_LOAD_KWH = 200
MIN_DAILY_IMPORT_KWH = Decimal("0.01")
MAX_DAILY_IMPORT_KWH = 9000
UINT16_MAX = 65535

# Mains voltage at or below this threshold indicates a grid outage.
OUTAGE_THRESHOLD_V = 100

# Daily counters may reset late, so they are only considered valid from this local hour onward.
COUNTER_SETTLED_HOUR = 1

# Gaps between samples longer than this are treated as missing data and are not interpolated.
MAX_BRIDGED_GAP_S = 2 * HOUR


def pv_power() -> Column:
    """Return the total power of both PV strings. The first is required; a null second string counts as 0."""
    return F.expr("CAST(pv1_power + coalesce(pv2_power, 0.00) AS DECIMAL(10, 2))")


def grid_import_power() -> Column:
    """Return the power imported from the grid, or 0 when exporting or when there is no grid meter."""
    return F.expr("greatest(grid_power, 0.00)")


def clean_electronics_temp(col_name: str) -> Column:
    """Null out sentinel values in an inverter or DC temperature column."""
    return F.when(F.col(col_name) < MAX_ELECTRONICS_TEMP_C, F.col(col_name))


def battery_temp() -> Column:
    """Null out non-positive battery temperatures, since a missing probe reports zero."""
    return F.when(F.col("battery_temp") > 0, F.col("battery_temp"))


def has_pv_counter() -> Column:
    """Return whether the daily PV energy counter is positive."""
    return F.col("daily_pv_energy") > 0


def clean_pv_counter() -> Column:
    """Null out spurious zeros in the daily PV energy counter."""
    return F.when(has_pv_counter(), F.col("daily_pv_energy"))


def has_valid_load_counter() -> Column:
    """Return whether the daily load counter is within the valid range."""
    counter = F.col("daily_load_energy")
    return (counter > 0) & (counter < MAX_DAILY_LOAD_KWH)


def clean_load_counter() -> Column:
    """Null out spurious zeros and spikes in the daily load counter."""
    return F.when(has_valid_load_counter(), F.col("daily_load_energy"))


def clean_import_counter() -> Column:
    """Null out spurious zeros and spikes in the daily grid import counter."""
    counter = F.col("daily_grid_import")
    return F.when(counter.between(MIN_DAILY_IMPORT_KWH, MAX_DAILY_IMPORT_KWH), counter)


def self_sufficiency(load_kwh: Column, grid_kwh: Column) -> Column:
    """Return the integer percentage of load not supplied by the grid, clamped to 0-100. Load must be positive."""
    percent = F.bround((load_kwh - grid_kwh) * 100 / load_kwh, 0)
    return F.least(F.greatest(percent, F.lit(0)), F.lit(100)).cast("int")
