"""Decode cloud polls, each with five realtime JSON responses and optionally three temperature history responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import loose_json
from sunledger.functions.clock import parse_local_time
from sunledger.functions.loose_json import (
    get_array,
    is_truthy,
    get_variant,
    get_number,
    get_string,
    to_number,
)

REALTIME_ENDPOINTS = ("flow", "input", "battery", "grid", "load")
HISTORY_ENDPOINTS = ("dc_temp", "temp", "ac_temp")

OK = "ok"
_HTTP_NOT_FOUND = 404
_HISTORY_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Single-source measures, mapped to their endpoint and the JSON path within its payload.
_MEASURE_SOURCES = {
    "battery_voltage": ("battery", "voltage"),
    "battery_current": ("battery", "current"),
    "battery_temp": ("battery", "temp"),
    "grid_voltage": ("grid", "vip[0].volt"),
    "grid_frequency": ("grid", "fac"),
    "grid_current": ("grid", "vip[0].current"),
    "load_voltage": ("load", "vip[0].volt"),
    "daily_pv_energy": ("input", "etoday"),
    "total_pv_energy": ("input", "etotal"),
    "daily_battery_charge": ("battery", "etodayChg"),
    "daily_battery_discharge": ("battery", "etodayDischg"),
    "daily_grid_import": ("grid", "etodayFrom"),
    "daily_grid_export": ("grid", "etodayTo"),
    "daily_load_energy": ("load", "dailyUsed"),
}


def decode_polls(polls: DataFrame) -> DataFrame:
    """Add all columns decoded from each poll's responses. Spark prunes any that are not selected.

    - Triage: `outcome`, `failed_endpoint`, and for usable polls `null_payloads` and `poll_success`.
    - The realtime measures, as unrounded doubles.
    - History: `has_history`, `dc_temp` and `inverter_temp`.

    This transformation is stateless, so it supports streaming. It does not deduplicate redelivered polls.
    """
    endpoints = REALTIME_ENDPOINTS + HISTORY_ENDPOINTS
    is_ok = F.col("fault").isNull()
    null_payloads = F.array(
        *(
            F.when(~loose_json.is_present(_payload(name)), name)
            for name in REALTIME_ENDPOINTS
        )
    )
    with_responses = polls.withColumns(
        {f"{name}_response": _first_response(name) for name in endpoints}
    )
    return (
        loose_json.parse_json_objects(
            with_responses,
            {
                f"{name}_document": _response_body(_response_column(name))
                for name in endpoints
            },
        )
        .withColumns(
            {
                f"{name}_payload": get_variant(f"{name}_document", "data")
                for name in endpoints
            }
        )
        .withColumns(
            {
                "fault": F.coalesce(*map(_response_error, REALTIME_ENDPOINTS)),
                "string1": _pv_string_entries(1),
                "string2": _pv_string_entries(2),
            }
        )
        .select(
            *polls.columns,
            F.coalesce("fault.outcome", F.lit(OK)).alias("outcome"),
            "fault.failed_endpoint",
            F.when(is_ok, F.array_compact(null_payloads)).alias("null_payloads"),
            F.when(is_ok, loose_json.is_present(_payload("flow"))).alias(
                "poll_success"
            ),
            *(value.alias(name) for name, value in _measure_columns().items()),
            F.coalesce(*map(_response_column, HISTORY_ENDPOINTS))
            .isNotNull()
            .alias("has_history"),
            _last_temperature("dc_temp").alias("dc_temp"),
            F.coalesce(_last_temperature("temp"), _last_temperature("ac_temp")).alias(
                "inverter_temp"
            ),
        )
    )


def extract_history_points(polls: DataFrame, zone: str) -> DataFrame:
    """Return one row per positive history temperature with a valid local time, including `endpoint` and `position`."""
    bodies = F.create_map(
        *(
            part
            for name in HISTORY_ENDPOINTS
            for part in (F.lit(name), _response_body(_first_response(name)))
        )
    )
    source_columns = ["poll_id", "polled_at", "site_name", "inverter_sn", "endpoint"]
    responses = polls.withColumnRenamed("time", "polled_at").select(
        "*", F.explode(bodies).alias("endpoint", "body")
    )
    records = F.posexplode_outer(get_array("document", "data.infos[0].records")).alias(
        "position", "record"
    )
    time_text = F.regexp_extract(get_string("record", "time"), _HISTORY_TIME_PATTERN, 0)
    time = parse_local_time(F.translate(time_text, " ", "T"), zone)
    return (
        loose_json.parse_json_objects(
            responses.dropna(subset="body"), {"document": F.col("body")}
        )
        .select(*source_columns, records)
        .select(
            *source_columns,
            "position",
            time.alias("time"),
            get_number("record", "value").alias("value"),
        )
        .filter("time IS NOT NULL AND value > 0")
    )


def payload_field_drift(polls: DataFrame) -> DataFrame:
    """Return response and inverter counts and first and last seen times per endpoint, payload field and JSON type.

    Each response is reduced to its field names and types before deduplication to avoid shuffling JSON text.
    """
    poll_columns = ["poll_id", "time", "inverter_sn"]
    responses = polls.select(
        *poll_columns, F.posexplode("responses").alias("position", "response")
    )
    field_types = F.transform_values(
        loose_json.variant_to_map(get_variant("document", "data")),
        lambda _, value: loose_json.json_type(value),
    )
    return (
        loose_json.parse_json_objects(
            responses, {"document": _response_body(F.col("response"))}
        )
        .filter("response.endpoint IS NOT NULL")
        .select(
            *poll_columns, "position", "response.endpoint", field_types.alias("types")
        )
        .dropDuplicates(["poll_id", "position"])
        .select(
            "time",
            "inverter_sn",
            "endpoint",
            F.explode("types").alias("field", "json_type"),
        )
        .groupBy("endpoint", "field", "json_type")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("inverter_sn").alias("inverters"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


def _response_column(endpoint: str) -> Column:
    return F.col(f"{endpoint}_response")


def _payload(endpoint: str) -> Column:
    return F.col(f"{endpoint}_payload")


def _first_response(endpoint: str) -> Column:
    return F.expr(
        f"get(responses, int(array_position(responses.endpoint, '{endpoint}')) - 1)"
    )


def _response_body(response: Column) -> Column:
    return F.when(loose_json.is_http_success(response["status"]), response["body"])


def _response_error(endpoint: str) -> Column:
    """Return an error struct for a failed response, or null. An endpoint the device lacks (404) is not an error."""
    response = _response_column(endpoint)
    status = response["status"]
    has_error = (
        response.isNotNull()
        & ~status.eqNullSafe(_HTTP_NOT_FOUND)
        & F.col(f"{endpoint}_document").isNull()
    )
    outcome = F.when(loose_json.is_http_success(status), "bad_json").otherwise(
        "http_error"
    )
    return F.when(
        has_error,
        F.struct(outcome.alias("outcome"), F.lit(endpoint).alias("failed_endpoint")),
    )


def _pv_string_entries(string_number: int) -> Column:
    """Return the input payload's entries for one PV string."""
    entries = get_array(_payload("input"), "pvIV")
    return F.filter(
        entries,
        lambda entry: F.to_json(get_variant(entry, "pvNo")).try_cast("double")
        == string_number,
    )


def _measure_columns() -> dict[str, Column]:
    """Build a column for each realtime measure, applying endpoint precedence where there are multiple sources."""
    flow, battery, grid, load = map(_payload, ("flow", "battery", "grid", "load"))
    has_load_detail = F.size(loose_json.variant_to_map(load)) > 0
    return {
        **_pv_string_measures(1),
        **_pv_string_measures(2),
        **{
            name: get_number(_payload(endpoint), path)
            for name, (endpoint, path) in _MEASURE_SOURCES.items()
        },
        "battery_power": F.coalesce(
            get_number(flow, "battPower"), get_number(battery, "power")
        ),
        "battery_soc": F.coalesce(
            get_number(flow, "soc"), _number_with_fallback(battery, "soc", "bmsSoc")
        ),
        "grid_power": F.coalesce(
            get_number(flow, "gridOrMeterPower"), get_number(grid, "vip[0].power")
        ),
        "load_power": F.when(
            has_load_detail, _number_with_fallback(load, "totalPower", "upsPowerTotal")
        ).otherwise(get_number(flow, "loadOrEpsPower")),
    }


def _pv_string_measures(string_number: int) -> dict[str, Column]:
    entries = F.col(f"string{string_number}")
    last_entry_with_power = _last_element(
        F.filter(entries, lambda entry: is_truthy(get_variant(entry, "ppv")))
    )
    power = F.coalesce(
        get_string(last_entry_with_power, "ppv"),
        get_string(_payload("flow"), f"pv[{string_number - 1}].power"),
    )
    return {
        f"pv{string_number}_voltage": get_number(_last_element(entries), "vpv"),
        f"pv{string_number}_current": get_number(_last_element(entries), "ipv"),
        f"pv{string_number}_power": to_number(power),
    }


def _number_with_fallback(
    payload: Column, primary_field: str, fallback_field: str
) -> Column:
    """Parse `primary_field`, or `fallback_field` if it is blank or 0. A malformed value gives null, not the fallback."""
    primary_text = F.when(
        is_truthy(get_variant(payload, primary_field)),
        get_string(payload, primary_field),
    )
    return to_number(primary_text.otherwise(get_string(payload, fallback_field)))


def _last_temperature(endpoint: str) -> Column:
    """Return the last positive value in a daily history, where future hours are padded with zeros."""
    records = F.try_variant_get(
        _payload(endpoint), "$.infos[0].records", "array<struct<value:string>>"
    )
    return _last_element(
        F.filter(F.transform(records["value"], to_number), lambda value: value > 0)
    )


def _last_element(values: Column) -> Column:
    return F.try_element_at(values, F.lit(-1))
