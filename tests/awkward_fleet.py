"""Synthetic edge-case test data: boundary values, ties, nulls, duplicates and malformed JSON.

Values are sampled from small pools around the library's thresholds, so that rare cases occur often.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from sunledger.plans.upkeep.queries import SAMPLE_SITE
from sunledger.sources import schemas

SITE_NAMES = [
    "Alder",
    "ALDER",
    "alder ",
    "Bé_ta",
    "Be%ta",
    "a\\b",
    "",
    "Cedar\nTwo",
    "Dune.*",
    "Elm",
    "Fir",
    "Gum 🌞",
]
UNREGISTERED_SITES = ["Ghost", "New-1", "New-2"]
SERIALS = ["S1", "S2", "S3", "CONFIRM-1", "confirm-2", "", None]
FIRST_ID = 10**12

_POWER_VALUES = [
    None,
    0,
    14.5,
    15,
    -15,
    15.5,
    -15.5,
    50,
    50.5,
    499.5,
    500,
    599.5,
    -600,
    1000,
    1250,
    2499.5,
    3000.5,
    65535,
]
_COUNTER_VALUES = [
    None,
    -1,
    0,
    0.01,
    0.04,
    0.25,
    0.35,
    3,
    8,
    100,
    199.99,
    200,
    400,
    9000,
    9000.01,
]
_VALUE_POOLS = {
    "battery_soc": [None, 0, 24.9, 25, 25.1, 30, 40, 60, 60.1, 70, 80, 100, 6553.5],
    "grid_voltage": [None, 0, 0, 100, 100.01, 229.99, 230, 230.01, 253.01],
    "battery_voltage": [None, 0, 52.25, 52.3],
    "grid_frequency": [None, 0, 49.499, 49.995, 50.005],
    "total_pv_energy": [None, 0, 0.1, 10, 3276.9, 3286.9, 6553.5],
    "daily_battery_charge": [None, 1, 1, 1, 2],
    **dict.fromkeys(
        ["battery_temp", "inverter_temp", "dc_temp"], [None, -3, 0, 5, 5.1, 99.9, 100]
    ),
}
_EDGE_CASE_STRINGS = [
    "0",
    "0.0",
    "",
    "--",
    "NaN",
    "Infinity",
    " 7.5 ",
    "1e2",
    "1e999",
    "12d",
]
_EDGE_CASE_JSON_VALUES = [None, 0, 0.0, *_EDGE_CASE_STRINGS, True, False, [], {}, [1]]
_PATTERN_PARTS = ["%", "%", "_", "\\", "a", "E", "lder", "é", ".", "ta", " "]
_NUMBERS = [1, -2.665, 2.675, "54.35", "-0.9", 0.99, 999.9995, "230"]
_OVERFLOW_VALUES = [99999.995, 1e12, "3e30", 2**31]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[1]",
    '"text"',
    "null",
    '{"data":',
    '{"data":{}} trailing',
    "{},{}",
    "{}]",
]
_TIMES = [
    *(
        "2025-03-10T06:00",
        "2025-03-10T06:00:30",
        "2025-03-10T06:00Z",
        "2025-03-10T06:00:15-03:30",
    ),
    *(
        "2025-02-30T06:00",
        "2025-03-10T25:00",
        "2025-03-10",
        "2025-03-10 06:00",
        "",
        "dawn",
        None,
        5,
    ),
]


def generate_edge_case_tables(
    now: datetime, register_map: list[dict], seed: int = 1
) -> dict[str, list[dict]]:
    """Generate rows for every input table. Historical rows end at `now`; site changes and landing records start there."""
    generator = _RecordGenerator(seed, now)
    addresses = [register["address"] for register in register_map]
    readings = [generator.reading() for _ in range(2500)] + generator.stuck_logger()
    legacy_readings = [
        {name: row[name] for name in schemas.LEGACY_READINGS.names}
        for row in readings[::12]
    ]
    readings += [
        {**row, "site_name": SAMPLE_SITE, "source_type": "deye"}
        for row in legacy_readings[::3]
    ]
    return {
        "sites": [generator.site(index, name) for index, name in enumerate(SITE_NAMES)],
        "site_changes": generator.with_repeats(
            [generator.change(index) for index in range(250)]
        ),
        "solar_readings": generator.with_repeats(readings),
        "legacy_readings": generator.with_repeats(legacy_readings),
        "weather_readings": generator.with_repeats(
            [generator.observation() for _ in range(600)]
        ),
        "modbus_polls": generator.with_repeats(
            [generator.modbus_poll(index, addresses) for index in range(150)]
        ),
        "cloud_polls": generator.with_repeats(
            [generator.cloud_poll(index) for index in range(400)]
        ),
        "cloud_plants": [
            generator.plant(name, position)
            for name in SITE_NAMES[2:]
            for position in (3, 1)
        ],
        "weather_fetches": generator.with_repeats(
            [generator.fetch(index) for index in range(400)]
        ),
        "dashboard_requests": [generator.request(index) for index in range(500)],
        "register_map": [],
        "weather_codes": [],
    }


class _RecordGenerator(Random):
    def __init__(self, seed: int, now: datetime) -> None:
        super().__init__(seed)
        self.now = now
        midnight = (now + timedelta(hours=2)).replace(
            hour=0, minute=0, second=0, microsecond=0
        ) - timedelta(hours=2)
        days = [
            midnight - timedelta(days=days_ago) for days_ago in (0, 1, 2, 9, 10, 15, 70)
        ]
        self.anchors = [
            day + timedelta(hours=hour) for day in days for hour in (-6, 0, 1, 6, 8, 10)
        ]
        self.anchors += [now - timedelta(days=14), *[now] * 6]

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def past_time(self) -> datetime:
        offset = timedelta(seconds=self.choice([0, 0, 20, 40, -300, -301, -600, 900]))
        return min(
            self.now,
            self.choice(self.anchors)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 1, -1])),
        )

    def landed_time(self) -> datetime:
        seconds = self.choice([0, 43_200]) + 300 * self.randrange(14)
        return self.now + timedelta(
            seconds=seconds, microseconds=self.choice([0, 0, 1, -1])
        )

    def details(self, site_name: str | None, vendor: str | None) -> dict:
        inverters = [
            {
                "name": self.mostly(self.choice(["A", "B"]), [None]),
                "dongle_serial": self.choice([1, 2, 3, 4, None]),
                "inverter_sn": self.mostly(self.choice(SERIALS[:3]), SERIALS, 0.4),
            }
            for _ in range(self.randrange(1, 5))
        ]
        return {
            "site_name": site_name,
            "display_name": self.choice(["Home", "home", "Zed"]),
            "source_type": vendor,
            "location": self.choice([None, "Here", "There"]),
            "latitude": self.mostly(self.choice([0, 0, 0.017, 0.034, 0.06]), [None]),
            "longitude": self.mostly(0, [None, 179.999, -179.999], 0.3),
            "inverters": self.mostly(
                [self.mostly(inverter, [None]) for inverter in inverters], [None, []]
            ),
            "sunsynk_plant_id": self.choice([None, "", "P1", "P2"]),
        }

    def site(self, index: int, site_name: str) -> dict:
        audit_fields = {
            "id": FIRST_ID + index,
            "created_at": self.now,
            "updated_at": self.now,
        }
        return {
            **self.details(site_name, schemas.VENDORS[index % 2]),
            "enabled": index not in (4, 9),
            **audit_fields,
        }

    def change(self, index: int) -> dict:
        vendor = self.mostly(self.choice(schemas.VENDORS), [None, "Deye"], 0.2)
        return {
            **self.details(
                self.choice([*SITE_NAMES[:5], *UNREGISTERED_SITES, None]), vendor
            ),
            "change_id": FIRST_ID + index,
            "changed_at": self.landed_time() + timedelta(days=self.mostly(0, [1, 3])),
            "kind": self.choice(["add", "locate", "enable", "serial", "serial", "Add"]),
            "display_name": self.mostly("New", [None, ""], 0.3),
            "enabled": self.choice([True, True, False, None]),
            "inverter_index": self.choice([0, 0, 1, 2, 9, -1, -2, None]),
            "inverter_sn": self.choice(SERIALS),
        }

    def reading(self) -> dict:
        pools = {
            name: _VALUE_POOLS.get(
                name, _COUNTER_VALUES if "daily" in name else _POWER_VALUES
            )
            for name in schemas.MEASURES
        }
        return {
            "time": self.past_time(),
            "site_name": self.mostly(
                SITE_NAMES[0], SITE_NAMES[:-2] + UNREGISTERED_SITES[:1], 0.66
            ),
            "source_type": self.mostly("deye", ["sunsynk"], 0.3),
            "inverter_name": self.choice(["A", "A", "B", "C"]),
            "inverter_sn": self.mostly("S1", SERIALS[:-1], 0.2),
            "poll_duration_ms": self.choice([None, 0, 900, 10_000]),
            "poll_success": self.random() < 0.6,
            **{name: self.choice(pool) for name, pool in pools.items()},
        }

    def stuck_logger(self) -> list[dict]:
        stuck_reading = {
            **self.reading(),
            "inverter_name": "Stuck",
            "battery_voltage": 50,
            "grid_voltage": 0,
            "load_power": 7,
        }
        return [
            {
                **stuck_reading,
                "site_name": SITE_NAMES[-2],
                "time": self.now - timedelta(hours=2 * n),
            }
            for n in range(1, 40)
        ]

    def observation(self) -> dict:
        time = self.past_time()
        return {
            "time": time,
            "site_name": self.mostly(
                SITE_NAMES[0], SITE_NAMES[:8] + UNREGISTERED_SITES[1:2], 0.66
            ),
            "temp_c": self.choice([None, -1.5, 25, 31]),
            "cloud_cover": self.choice([None, 29, 30, 69, 70]),
            "weather_code": self.choice([None, 0, 56, 96, -1]),
            "solar_rad": self.choice([None, 0, 0.01, 450, 900]),
            "sunrise": self.choice(
                [None, time, time + timedelta(seconds=3599), time + timedelta(hours=26)]
            ),
            "is_day": self.choice([None, False, True]),
        }

    def request(self, index: int) -> dict:
        pattern = "".join(self.choices(_PATTERN_PARTS, k=self.randrange(5)))
        return {
            "request_id": FIRST_ID + index,
            "time": self.past_time(),
            "route": self.mostly("/api/flow", ["/api/flow/", "/"]),
            "site_param": self.choice(
                [
                    None,
                    "aLDER",
                    "aLDER",
                    pattern,
                    pattern,
                    self.choice(SITE_NAMES).upper(),
                ]
            ),
        }

    def modbus_poll(self, index: int, addresses: list[int]) -> dict:
        def random_raw_value() -> int | None:
            return self.mostly(
                self.choice([0, 1, 900, 901, 1000, 1001, 1250]),
                [None, 32767, 32768, 65535],
                0.08,
            )

        registers = [
            {"address": address, "raw": random_raw_value()}
            for address in [*addresses, *self.sample(addresses, 3), 5, None]
        ]
        self.shuffle(registers)
        return {
            "poll_id": FIRST_ID + index,
            "time": self.landed_time(),
            "dongle_serial": self.randrange(1, 6),
            "poll_duration_ms": self.choice([None, 800]),
            "registers": self.mostly(
                registers, [None, [], [None, *registers], registers[5:]], 0.2
            ),
        }

    def value(self, edge_case_rate: float = 0.3):
        return self.mostly(
            self.mostly(self.choice(_NUMBERS), _EDGE_CASE_JSON_VALUES, edge_case_rate),
            _OVERFLOW_VALUES,
            0.01,
        )

    def payload(self, *fields: str, **nested):
        field_values = {**{name: self.value() for name in fields}, **nested}
        return self.mostly(
            {
                name: value
                for name, value in field_values.items()
                if self.random() < 0.9
            },
            _EDGE_CASE_JSON_VALUES,
        )

    def entries(self, *fields: str, **choices: list):
        payloads = [
            self.payload(
                *fields, **{name: self.choice(pool) for name, pool in choices.items()}
            )
            for _ in range(self.randrange(5))
        ]
        return self.mostly(payloads, _EDGE_CASE_JSON_VALUES)

    def response(self, body: dict, error_rate: float) -> dict:
        return {
            "status": self.mostly(200, [None, 304, 400, 404, 404, 503], error_rate),
            "body": self.mostly(
                self.mostly("", [" \n"]) + json.dumps(body),
                _MALFORMED_BODIES,
                error_rate,
            ),
        }

    def cloud_poll(self, index: int) -> dict:
        vip = self.entries("volt", "current", "power")
        payloads = {
            "flow": self.payload(
                "battPower",
                "soc",
                "gridOrMeterPower",
                "loadOrEpsPower",
                pv=self.entries("power"),
            ),
            "input": self.payload(
                "etoday",
                "etotal",
                pvIV=self.entries("vpv", "ipv", "ppv", pvNo=[1, 1.0, 2, 3]),
            ),
            "battery": self.payload(
                "voltage",
                "current",
                "temp",
                "power",
                "soc",
                "bmsSoc",
                "etodayChg",
                "etodayDischg",
            ),
            "grid": self.payload("fac", "etodayFrom", "etodayTo", vip=vip),
            "load": self.payload("totalPower", "upsPowerTotal", "dailyUsed", vip=vip),
        }
        for endpoint in self.sample(["dc_temp", "temp", "ac_temp"], self.randrange(4)):
            payloads[endpoint] = self.payload(
                infos=[self.payload(records=self.entries("value")) for _ in range(2)]
            )
        responses = [
            {"endpoint": endpoint, **self.response({"data": data}, 0.03)}
            for endpoint, data in payloads.items()
        ]
        duplicate_keys_body = '{"data":{"soc":1,"soc":"2"}}'
        responses.append(
            {
                "endpoint": self.choice(["flow", "FLOW", None]),
                "status": 200,
                "body": duplicate_keys_body,
            }
        )
        self.shuffle(responses)
        return {
            "poll_id": FIRST_ID + index,
            "time": self.landed_time(),
            "site_name": self.mostly(
                self.choice(SITE_NAMES[1::2]), SITE_NAMES + UNREGISTERED_SITES
            ),
            "inverter_sn": self.choice(SERIALS[:3]),
            "poll_duration_ms": self.choice([None, 1500]),
            "responses": self.mostly(
                responses, [None, [], [None, *responses], responses[2:]]
            ),
        }

    def plant(self, site_name: str, position: int) -> dict:
        inverters = [
            {"sn": self.choice(SERIALS), "serial_num": self.choice(SERIALS)}
            for _ in range(4)
        ]
        return {
            "site_name": site_name,
            "list_position": position,
            "plant_id": self.choice(["P1", "P3"]),
            "inverters": self.mostly(inverters, [None, [], [None]], 0.3),
        }

    def fetch(self, index: int) -> dict:
        fields = [
            *(
                "temperature_2m",
                "apparent_temperature",
                "relative_humidity_2m",
                "wind_speed_10m",
                "wind_direction_10m",
            ),
            *(
                "shortwave_radiation",
                "cloud_cover",
                "precipitation",
                "weather_code",
                "uv_index",
                "is_day",
            ),
        ]
        body = {
            "current": self.mostly(
                {name: self.value(0.03) for name in fields if self.random() < 0.9},
                [None, {}],
            ),
            "daily": {
                name: self.mostly([self.choice(_TIMES)], [None, [], "06:00"])
                for name in ("sunrise", "sunset")
            },
        }
        return {
            "fetch_id": FIRST_ID + index,
            "time": self.landed_time(),
            "site_name": self.mostly(
                SITE_NAMES[0], SITE_NAMES + UNREGISTERED_SITES, 0.66
            ),
            **self.response(body, 0.08),
        }
