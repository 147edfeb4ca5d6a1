"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise

from pyspark.sql.types import DecimalType, IntegerType, StructType

from sunledger.sources import schemas

LOCAL_TZ = timezone(timedelta(hours=2))
REALTIME_ENDPOINTS = ["flow", "input", "battery", "grid", "load"]


def deduplicate_and_sort(records: list[dict], id_column: str) -> list[dict]:
    """Deduplicate records by ID and sort them by time and ID."""
    return sorted(
        {row[id_column]: row for row in records}.values(),
        key=lambda row: (row["time"], row[id_column]),
    )


def document(response: dict | None) -> dict | None:
    """Parse the body of a successful response as a JSON object, or return None."""
    if not response or response["status"] is None or response["status"] >= 400:
        return None
    try:
        parsed = json.loads(response["body"])
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def get_nested(value, *path):
    """Return the value at a path of dict keys and list indices, or None if it is missing."""
    for key in path:
        if isinstance(key, int):
            value = (
                value[key]
                if isinstance(value, list) and -len(value) <= key < len(value)
                else None
            )
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def number(value) -> float | None:
    """Convert a finite number or numeric string to a float, or return None."""
    try:
        return (
            float(value)
            if not isinstance(value, bool) and math.isfinite(float(value))
            else None
        )
    except (TypeError, ValueError):
        return None


def get_first_response(poll: dict, endpoint: str) -> dict | None:
    """Return the poll's first response from `endpoint`, if any."""
    return next(
        (
            response
            for response in poll["responses"] or []
            if response and response["endpoint"] == endpoint
        ),
        None,
    )


def is_usable(poll: dict) -> bool:
    """Return True if no realtime call failed. Missing responses and 404s do not count as failures."""
    responses = [get_first_response(poll, name) for name in REALTIME_ENDPOINTS]
    return all(
        response is None or response["status"] == 404 or document(response) is not None
        for response in responses
    )


def parse_cloud_measures(poll: dict) -> dict:
    """Extract the realtime measures from a usable poll."""
    flow, pv_input, battery, grid, load = (
        get_nested(document(get_first_response(poll, name)), "data")
        for name in REALTIME_ENDPOINTS
    )
    candidates = {
        "battery_voltage": [get_nested(battery, "voltage")],
        "battery_current": [get_nested(battery, "current")],
        "battery_power": [get_nested(flow, "battPower"), get_nested(battery, "power")],
        "battery_soc": [
            get_nested(flow, "soc"),
            get_nested(battery, "soc") or get_nested(battery, "bmsSoc"),
        ],
        "battery_temp": [get_nested(battery, "temp")],
        "grid_voltage": [get_nested(grid, "vip", 0, "volt")],
        "grid_frequency": [get_nested(grid, "fac")],
        "grid_power": [
            get_nested(flow, "gridOrMeterPower"),
            get_nested(grid, "vip", 0, "power"),
        ],
        "grid_current": [get_nested(grid, "vip", 0, "current")],
        "load_power": [get_nested(flow, "loadOrEpsPower")],
        "load_voltage": [get_nested(load, "vip", 0, "volt")],
        "daily_pv_energy": [get_nested(pv_input, "etoday")],
        "total_pv_energy": [get_nested(pv_input, "etotal")],
        "daily_battery_charge": [get_nested(battery, "etodayChg")],
        "daily_battery_discharge": [get_nested(battery, "etodayDischg")],
        "daily_grid_import": [get_nested(grid, "etodayFrom")],
        "daily_grid_export": [get_nested(grid, "etodayTo")],
        "daily_load_energy": [get_nested(load, "dailyUsed")],
    }
    if isinstance(load, dict) and load:
        candidates["load_power"] = [
            get_nested(load, "totalPower") or get_nested(load, "upsPowerTotal")
        ]
    for pv_string in (1, 2):
        entries = [
            entry
            for entry in _as_list(get_nested(pv_input, "pvIV"))
            if get_nested(entry, "pvNo") == pv_string
        ]
        powers = [
            get_nested(flow, "pv", pv_string - 1, "power"),
            *filter(None, (get_nested(entry, "ppv") for entry in entries)),
        ]
        candidates[f"pv{pv_string}_voltage"] = [get_nested(entries, -1, "vpv")]
        candidates[f"pv{pv_string}_current"] = [get_nested(entries, -1, "ipv")]
        candidates[f"pv{pv_string}_power"] = powers[-1:]
    return {
        name: get_nested([x for x in map(number, values) if x is not None], 0)
        for name, values in candidates.items()
    }


def parse_cloud_temperatures(poll: dict) -> dict:
    """Extract the temperatures from a poll's history responses."""

    def get_last_positive(endpoint: str) -> float | None:
        records = _as_list(
            get_nested(
                document(get_first_response(poll, endpoint)),
                "data",
                "infos",
                0,
                "records",
            )
        )
        return get_nested(
            [
                value
                for record in records
                if (value := number(get_nested(record, "value")) or 0) > 0
            ],
            -1,
        )

    return {
        "dc_temp": get_last_positive("dc_temp"),
        "inverter_temp": get_last_positive("temp") or get_last_positive("ac_temp"),
    }


def weather_values(fetch: dict) -> dict | None:
    """Parse a weather fetch into a row of unrounded values, or return None if it cannot be decoded."""
    field_mapping = {
        "temp_c": "temperature_2m",
        "feels_like_c": "apparent_temperature",
        "humidity": "relative_humidity_2m",
        "wind_speed": "wind_speed_10m",
        "wind_direction": "wind_direction_10m",
        "solar_rad": "shortwave_radiation",
        **{
            name: name
            for name in (
                "cloud_cover",
                "precipitation",
                "weather_code",
                "uv_index",
                "is_day",
            )
        },
    }
    body = document(fetch)
    raw_values = {
        name: get_nested(body, "current", field)
        for name, field in field_mapping.items()
    }
    if body is None or any(
        value is not None and number(value) is None for value in raw_values.values()
    ):
        return None
    row = {name: number(value) for name, value in raw_values.items()}
    for name in ("humidity", "wind_direction", "cloud_cover", "weather_code", "is_day"):
        row[name] = None if row[name] is None else int(row[name])
    sun_times = {
        name: _parse_timestamp(get_nested(body, "daily", name, 0))
        for name in ("sunrise", "sunset")
    }
    metadata = {name: fetch[name] for name in ("fetch_id", "time", "site_name")}
    return {**metadata, **row, **sun_times, "is_day": bool(row["is_day"])}


def throttle_decisions(fetches: list[dict]) -> list[dict]:
    """Return the throttling decision for each distinct fetch."""
    last_accepted_by_site, decisions = {}, []
    for fetch in deduplicate_and_sort(fetches, "fetch_id"):
        last_accepted = last_accepted_by_site.get(fetch["site_name"])
        if last_accepted and fetch["time"] - last_accepted < timedelta(seconds=900):
            decision = "too_soon"
        elif weather_values(fetch):
            decision, last_accepted_by_site[fetch["site_name"]] = (
                "accepted",
                fetch["time"],
            )
        else:
            decision = "failed"
        metadata = {name: fetch[name] for name in ("fetch_id", "time", "site_name")}
        decisions.append(
            {**metadata, "decision": decision, "last_accepted": last_accepted}
        )
    return decisions


def count_rainflow_half_cycles(levels: list) -> Counter:
    """Count rainflow half cycles by depth, restarting the scan after each extracted cycle."""
    collapsed = [level for level, _ in groupby(levels)]
    reversals = [
        level
        for i, level in enumerate(collapsed)
        if i in (0, len(collapsed) - 1)
        or (level - collapsed[i - 1]) * (collapsed[i + 1] - level) < 0
    ]
    half_cycles, i = Counter(), 0
    while i + 3 < len(reversals):
        a, b, c, d = reversals[i : i + 4]
        if abs(b - c) <= min(abs(a - b), abs(c - d)):
            half_cycles[abs(b - c)] += 2
            del reversals[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    return half_cycles + Counter(abs(start - end) for start, end in pairwise(reversals))


class IngestOutcome:
    """Expected ingestion result: accepted rows per feed in `stored`, and rejected records in `refused`.

    Records matching `is_late` are treated as arriving after all others.
    """

    def __init__(
        self,
        tables: dict[str, list[dict]],
        discovered_inverters: list[dict],
        is_late=lambda record: False,
    ) -> None:
        self.stored = {"modbus": [], "cloud": [], "weather": []}
        self.refused = []
        enabled_sites = [site for site in tables["sites"] if site["enabled"]]
        self._modbus(tables["modbus_polls"], enabled_sites, tables["register_map"])
        self._cloud(
            sorted(deduplicate_and_sort(tables["cloud_polls"], "poll_id"), key=is_late),
            discovered_inverters,
        )
        self._weather(
            sorted(
                deduplicate_and_sort(tables["weather_fetches"], "fetch_id"), key=is_late
            ),
            enabled_sites,
        )

    def account(self) -> list[dict]:
        """Summarize each record: the sites it was stored for, its count of rows with a temperature, and any rejection reason."""
        summaries = {}
        for feed, rows in self.stored.items():
            for row in sorted(rows, key=lambda row: row["site_name"]):
                key = {
                    "feed": feed,
                    "record_id": row.get("poll_id", row.get("fetch_id")),
                    "time": row["time"],
                }
                empty_summary = key | {"stored_for": [], "with_temp": 0, "reason": None}
                summary = summaries.setdefault(tuple(key.values()), empty_summary)
                summary["stored_for"].append(row["site_name"])
                summary["with_temp"] += (
                    row.get("inverter_temp", row.get("temp_c")) is not None
                )
        output_columns = ("feed", "record_id", "time", "reason")
        rejected = [
            {name: row[name] for name in output_columns}
            | {"stored_for": [], "with_temp": 0}
            for row in self.refused
        ]
        return [*summaries.values(), *rejected]

    def _modbus(
        self, polls: list[dict], sites: list[dict], register_map: list[dict]
    ) -> None:
        registered_inverters = {
            (
                inverter["dongle_serial"],
                site["site_name"],
                inverter["name"],
                inverter["inverter_sn"],
            )
            for site in sites
            if site["source_type"] == "deye"
            for inverter in filter(None, site["inverters"] or [])
            if None not in (inverter["name"], inverter["inverter_sn"])
            and not inverter["inverter_sn"].startswith("CONFIRM")
        }
        for poll in deduplicate_and_sort(polls, "poll_id"):
            raw_by_address = {
                entry["address"]: entry["raw"]
                for entry in reversed(poll["registers"] or [])
                if entry
            }
            row = {
                register["measure"]: _decode_register(
                    raw_by_address.get(register["address"]), register
                )
                for register in register_map
            }
            row["poll_success"] = all(
                raw_by_address.get(register["address"]) is not None
                for register in register_map
            )
            matches = [
                identity
                for dongle, *identity in registered_inverters
                if dongle == poll["dongle_serial"]
            ]
            if not matches:
                self._refuse("modbus", poll["poll_id"], poll, "not_registered")
            for site, name, serial in matches:
                identity = {
                    "site_name": site,
                    "source_type": "deye",
                    "inverter_name": name,
                    "inverter_sn": serial,
                }
                self._store(
                    "modbus", "poll_id", {**poll, **row, **identity}, schemas.READINGS
                )

    def _cloud(self, polls: list[dict], discovered_inverters: list[dict]) -> None:
        by_position_desc = sorted(
            discovered_inverters, key=lambda row: -row["position"]
        )
        inverter_names = {
            (row["site_name"], row["inverter_sn"]): row["inverter_name"]
            for row in by_position_desc
        }
        poll_counts = Counter()
        for poll in polls:
            device_key = poll["site_name"], poll["inverter_sn"]
            if device_key not in inverter_names or not is_usable(poll):
                self._refuse(
                    "cloud",
                    poll["poll_id"],
                    poll,
                    "undecodable" if device_key in inverter_names else "not_registered",
                )
                continue
            row = {
                **poll,
                **parse_cloud_measures(poll),
                **(
                    parse_cloud_temperatures(poll)
                    if poll_counts[device_key] % 5 == 0
                    else {}
                ),
            }
            has_flow = (
                get_nested(document(get_first_response(poll, "flow")), "data")
                is not None
            )
            row |= {
                "source_type": "sunsynk",
                "inverter_name": inverter_names[device_key],
                "poll_success": has_flow,
            }
            self._store("cloud", "poll_id", row, schemas.READINGS)
            poll_counts[device_key] += 1

    def _weather(self, fetches: list[dict], sites: list[dict]) -> None:
        geolocated_sites = {
            site["site_name"]
            for site in sites
            if None not in (site["latitude"], site["longitude"])
        }
        accepted_times = {name: [] for name in geolocated_sites}
        for fetch in fetches:
            row = weather_values(fetch)
            if fetch["site_name"] not in geolocated_sites:
                self._refuse("weather", fetch["fetch_id"], fetch, "not_registered")
            elif not row or any(
                abs(fetch["time"] - accepted_at).total_seconds() < 900
                for accepted_at in accepted_times[fetch["site_name"]]
            ):
                self._refuse(
                    "weather",
                    fetch["fetch_id"],
                    fetch,
                    "too_soon" if row else "undecodable",
                )
            else:
                accepted_times[fetch["site_name"]].append(fetch["time"])
                self._store("weather", "fetch_id", row, schemas.WEATHER)

    def _store(self, feed: str, id_column: str, row: dict, schema: StructType) -> None:
        cast_row = {name: row.get(name) for name in (id_column, *schema.names)}
        overflow_columns = []
        for field in schema:
            value = cast_row[field.name]
            data_type = field.dataType
            if value is not None and isinstance(data_type, DecimalType):
                unscaled = (
                    Decimal(str(value))
                    .scaleb(data_type.scale)
                    .to_integral_value(ROUND_HALF_UP)
                )
                cast_row[field.name] = unscaled.scaleb(-data_type.scale)
                if abs(unscaled) >= 10**data_type.precision:
                    overflow_columns.append(field.name)
            elif (
                value is not None
                and isinstance(data_type, IntegerType)
                and not -(2**31) <= value < 2**31
            ):
                overflow_columns.append(field.name)
        if overflow_columns:
            self._refuse(feed, row[id_column], row, "overflow", overflow_columns)
        else:
            self.stored[feed].append(cast_row)

    def _refuse(
        self, feed: str, record_id: int, record: dict, reason: str, bad_columns=()
    ) -> None:
        row = {
            "feed": feed,
            "record_id": record_id,
            "time": record["time"],
            "reason": reason,
        }
        row["bad_columns"] = sorted(bad_columns)
        if row not in self.refused[-1:]:
            self.refused.append(row)


def _as_list(value) -> list:
    return value if isinstance(value, list) else []


def _parse_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not re.match(r".{10}T\d\d:\d\d", text):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=parsed.tzinfo or LOCAL_TZ)


def _decode_register(raw: int | None, register: dict) -> Decimal | None:
    if raw is None:
        return None
    raw = int.from_bytes(raw.to_bytes(2), signed=register["is_signed"])
    if register["is_temperature"] and raw > 900:
        raw = max(raw - 1000, 0)
    return (
        None
        if (register["measure"], raw) == ("battery_temp", 0)
        else raw * register["factor"]
    )
