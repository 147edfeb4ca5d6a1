"""Explicit schemas for all tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of `source_type`: inverters polled over Modbus, and inverters polled through the vendor's cloud API.
MODBUS_VENDOR = "deye"
CLOUD_VENDOR = "sunsynk"
VENDORS = (MODBUS_VENDOR, CLOUD_VENDOR)

# Inverter names are not unique across sites, so inverters need a composite key.
SITE_KEY = ["site_name"]
INVERTER_KEY = ["site_name", "inverter_name"]

_BOOL = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_schema(*required: str, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return `schema` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


_SITE_DETAIL_TYPES = {
    "site_name": _TEXT,
    "display_name": _TEXT,
    "source_type": _TEXT,
    "enabled": _BOOL,
    "location": _TEXT,
    "latitude": DecimalType(9, 6),
    "longitude": DecimalType(9, 6),
    "inverters": ArrayType(
        _build_schema(name=_TEXT, ip=_TEXT, dongle_serial=_LONG, inverter_sn=_TEXT)
    ),
    "sunsynk_plant_id": _TEXT,
}
SITE_DETAIL_COLUMNS = list(_SITE_DETAIL_TYPES)

SITES = _build_schema(
    *(
        "id",
        "site_name",
        "display_name",
        "source_type",
        "enabled",
        "created_at",
        "updated_at",
    ),
    id=_LONG,
    **_SITE_DETAIL_TYPES,
    created_at=_TIME,
    updated_at=_TIME,
)

SITE_CHANGES = _build_schema(
    *("change_id", "changed_at", "kind"),
    change_id=_LONG,
    changed_at=_TIME,
    kind=_TEXT,
    **_SITE_DETAIL_TYPES,
    inverter_index=_INT,
    inverter_sn=_TEXT,
)

READINGS = _build_schema(
    *(
        "time",
        "site_name",
        "source_type",
        "inverter_name",
        "inverter_sn",
        "poll_success",
    ),
    time=_TIME,
    site_name=_TEXT,
    source_type=_TEXT,
    inverter_name=_TEXT,
    inverter_sn=_TEXT,
    pv1_voltage=DecimalType(7, 2),
    pv1_current=DecimalType(7, 2),
    pv1_power=DecimalType(9, 2),
    pv2_voltage=DecimalType(7, 2),
    pv2_current=DecimalType(7, 2),
    pv2_power=DecimalType(9, 2),
    battery_voltage=DecimalType(7, 2),
    battery_current=DecimalType(7, 2),
    battery_power=DecimalType(9, 2),
    battery_soc=DecimalType(5, 1),
    battery_temp=DecimalType(5, 1),
    grid_voltage=DecimalType(7, 2),
    grid_frequency=DecimalType(6, 3),
    grid_power=DecimalType(9, 2),
    grid_current=DecimalType(7, 2),
    load_power=DecimalType(9, 2),
    load_voltage=DecimalType(7, 2),
    inverter_temp=DecimalType(5, 1),
    dc_temp=DecimalType(5, 1),
    daily_pv_energy=DecimalType(9, 2),
    total_pv_energy=DecimalType(12, 2),
    daily_battery_charge=DecimalType(9, 2),
    daily_battery_discharge=DecimalType(9, 2),
    daily_grid_import=DecimalType(9, 2),
    daily_grid_export=DecimalType(9, 2),
    daily_load_energy=DecimalType(9, 2),
    poll_duration_ms=_INT,
    poll_success=_BOOL,
    ct_power=DecimalType(9, 2),
    ct_load_power=DecimalType(9, 2),
)
MEASURES = [field.name for field in READINGS if isinstance(field.dataType, DecimalType)]

LEGACY_READINGS = drop_fields(READINGS, "site_name", "source_type")

WEATHER = _build_schema(
    *("time", "site_name"),
    time=_TIME,
    site_name=_TEXT,
    temp_c=DecimalType(5, 1),
    feels_like_c=DecimalType(5, 1),
    cloud_cover=_INT,
    precipitation=DecimalType(6, 2),
    wind_speed=DecimalType(6, 1),
    wind_direction=_INT,
    humidity=_INT,
    weather_code=_INT,
    uv_index=DecimalType(4, 1),
    sunrise=_TIME,
    sunset=_TIME,
    solar_rad=DecimalType(8, 2),
    is_day=_BOOL,
)

MODBUS_POLLS = _build_schema(
    *("poll_id", "time", "dongle_serial"),
    poll_id=_LONG,
    time=_TIME,
    dongle_serial=_LONG,
    poll_duration_ms=_INT,
    registers=ArrayType(_build_schema(address=_INT, raw=_INT)),
)

CLOUD_POLLS = _build_schema(
    *("poll_id", "time", "site_name", "inverter_sn"),
    poll_id=_LONG,
    time=_TIME,
    site_name=_TEXT,
    inverter_sn=_TEXT,
    poll_duration_ms=_INT,
    responses=ArrayType(_build_schema(endpoint=_TEXT, status=_INT, body=_TEXT)),
)

CLOUD_PLANTS = _build_schema(
    *("site_name", "list_position", "plant_id"),
    site_name=_TEXT,
    list_position=_INT,
    plant_id=_TEXT,
    inverters=ArrayType(_build_schema(sn=_TEXT, serial_num=_TEXT)),
)

WEATHER_FETCHES = _build_schema(
    *("fetch_id", "time", "site_name"),
    fetch_id=_LONG,
    time=_TIME,
    site_name=_TEXT,
    status=_INT,
    body=_TEXT,
)

DASHBOARD_REQUESTS = _build_schema(
    *("request_id", "time", "route"),
    request_id=_LONG,
    time=_TIME,
    route=_TEXT,
    site_param=_TEXT,
)

REGISTER_MAP = _build_schema(
    *("measure", "address", "factor", "is_signed", "is_temperature"),
    measure=_TEXT,
    address=_LONG,
    factor=DecimalType(3, 2),
    is_signed=_BOOL,
    is_temperature=_BOOL,
)

WEATHER_CODES = _build_schema(
    *("weather_code", "emoji", "description"),
    weather_code=_LONG,
    emoji=_TEXT,
    description=_TEXT,
)

QUARANTINE = _build_schema(
    *("feed", "reason"),
    feed=_TEXT,
    record_id=_LONG,
    time=_TIME,
    reason=_TEXT,
    bad_columns=ArrayType(_TEXT),
    raw=_TEXT,
)

SCHEMAS_BY_NAME = {
    "sites": SITES,
    "site_changes": SITE_CHANGES,
    "solar_readings": READINGS,
    "legacy_readings": LEGACY_READINGS,
    "weather_readings": WEATHER,
    "modbus_polls": MODBUS_POLLS,
    "cloud_polls": CLOUD_POLLS,
    "cloud_plants": CLOUD_PLANTS,
    "weather_fetches": WEATHER_FETCHES,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "register_map": REGISTER_MAP,
    "weather_codes": WEATHER_CODES,
    "quarantine": QUARANTINE,
}

# Feeds whose files may land in nested subfolders at any depth.
LANDING_TABLES = ("modbus_polls", "cloud_polls", "weather_fetches")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatchError` unless `actual` has every column in `expected` with the same type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
