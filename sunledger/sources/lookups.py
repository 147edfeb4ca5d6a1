"""Built-in lookup tables, used as defaults when a data folder does not provide its own."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources import schemas

# Modbus inverter holding registers, in the column order of the readings table:
# (measure, address, scale factor, encoding).
_REGISTERS = [
    ("pv1_voltage", 109, "0.1", "unsigned"),
    ("pv1_current", 110, "0.1", "unsigned"),
    ("pv1_power", 186, "1", "signed"),
    ("pv2_voltage", 111, "0.1", "unsigned"),
    ("pv2_current", 112, "0.1", "unsigned"),
    ("pv2_power", 187, "1", "signed"),
    ("battery_voltage", 183, "0.01", "unsigned"),
    ("battery_current", 191, "0.01", "signed"),
    ("battery_power", 190, "1", "signed"),
    ("battery_soc", 184, "1", "unsigned"),
    ("battery_temp", 182, "0.1", "temperature"),
    ("grid_voltage", 150, "0.1", "unsigned"),
    ("grid_frequency", 79, "0.01", "unsigned"),
    ("grid_power", 169, "1", "signed"),
    ("grid_current", 160, "0.01", "signed"),
    ("load_power", 178, "1", "unsigned"),
    ("load_voltage", 154, "0.1", "unsigned"),
    ("inverter_temp", 90, "0.1", "temperature"),
    ("dc_temp", 91, "0.1", "temperature"),
    ("daily_pv_energy", 108, "0.1", "unsigned"),
    ("total_pv_energy", 68, "0.1", "unsigned"),
    ("daily_battery_charge", 70, "0.1", "unsigned"),
    ("daily_battery_discharge", 71, "0.1", "unsigned"),
    ("daily_grid_import", 76, "0.1", "unsigned"),
    ("daily_grid_export", 77, "0.1", "unsigned"),
    ("daily_load_energy", 84, "0.1", "unsigned"),
    ("ct_power", 172, "1", "signed"),
    ("ct_load_power", 167, "1", "signed"),
]

# WMO weather interpretation codes: (code, icon, description).
_WEATHER_CODES = [
    (0, "🌞", "Cloudless"),
    (1, "🌞", "A few clouds"),
    (2, "🌥️", "Sun and cloud"),
    (3, "🌥️", "Solid cloud"),
    (45, "🌁", "Fog"),
    (48, "🌁", "Fog with rime"),
    (51, "💧", "Fine drizzle"),
    (53, "💧", "Steady drizzle"),
    (55, "💧", "Thick drizzle"),
    (61, "☔", "A little rain"),
    (63, "☔", "Steady rain"),
    (65, "☔", "Pouring rain"),
    (71, "⛄", "A little snow"),
    (73, "⛄", "Steady snow"),
    (75, "⛄", "Thick snow"),
    (80, "💦", "Passing showers"),
    (81, "💦", "Sharp showers"),
    (82, "💦", "Cloudbursts"),
    (95, "⚡", "Thunder"),
    (96, "🧊", "Thunder and some hail"),
    (99, "🧊", "Thunder and severe hail"),
]

# Shortened forms of the two longest descriptions, for narrow panels.
_SHORT_DESCRIPTIONS = {96: "Some hail", 99: "Severe hail"}


def register_map(spark: SparkSession) -> DataFrame:
    """Return the Modbus register address, scale factor and encoding for each measure."""
    rows = [
        (
            measure,
            address,
            Decimal(factor),
            encoding == "signed",
            encoding == "temperature",
        )
        for measure, address, factor, encoding in _REGISTERS
    ]
    return spark.createDataFrame(rows, schemas.REGISTER_MAP)


def weather_codes(spark: SparkSession, short: bool = False) -> DataFrame:
    """Return the icon and description for each weather code, using shortened descriptions if `short` is set."""
    overrides = _SHORT_DESCRIPTIONS if short else {}
    rows = [
        (code, icon, overrides.get(code, description))
        for code, icon, description in _WEATHER_CODES
    ]
    return spark.createDataFrame(rows, schemas.WEATHER_CODES)


LOOKUPS_BY_NAME = {"register_map": register_map, "weather_codes": weather_codes}
