"""Tests for decoding and storing landed records. All payloads are synthetic."""

import json
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from sunledger.plans.ingest import cloud, loader, modbus, queries
from sunledger.sources import lookups, schemas
from sunledger.sources.fleet import Fleet
from sunledger.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_same_rows,
    failing_publish,
    make_df,
    read_rows,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)

START = utc("2025-03-10 10:00")


@pytest.fixture(scope="module")
def polls(fleet):
    return brute_force.deduplicate_and_sort(read_rows(fleet, "cloud_polls"), "poll_id")


@pytest.mark.parametrize("feed", ["modbus", "cloud", "weather"])
def test_stored_rows_match_brute_force(spark, fleet, outcome, feed):
    assert len(outcome.stored[feed]) > 50
    assert_same_rows(
        getattr(queries, f"{feed}_ingest")(spark, fleet), outcome.stored[feed]
    )


def test_quarantined_records_match_brute_force(spark, fleet, outcome):
    assert len({(row["feed"], row["reason"]) for row in outcome.refused}) == 9
    assert_same_rows(queries.ingest_quarantine(spark, fleet), outcome.refused)


def test_cloud_measures_match_brute_force(spark, fleet, polls):
    usable_polls = filter(brute_force.is_usable, polls)
    expected = [
        {"poll_id": poll["poll_id"], **brute_force.parse_cloud_measures(poll)}
        for poll in usable_polls
    ]
    assert_same_rows(queries.cloud_normalise(spark, fleet), expected)


def test_history_temperatures_match_brute_force(spark, fleet, polls):
    expected = [
        {"poll_id": poll["poll_id"], **brute_force.parse_cloud_temperatures(poll)}
        for poll in polls
        if any(
            brute_force.get_first_response(poll, name)
            for name in ("dc_temp", "temp", "ac_temp")
        )
    ]
    assert_same_rows(queries.cloud_history_temperatures(spark, fleet), expected)


def test_weather_values_match_brute_force(spark, fleet):
    fetches = brute_force.deduplicate_and_sort(
        read_rows(fleet, "weather_fetches"), "fetch_id"
    )
    expected = [
        {
            name: None if isinstance(value, int) and value >= 2**63 else value
            for name, value in row.items()
        }
        for row in filter(None, map(brute_force.weather_values, fetches))
    ]
    assert_same_rows(queries.weather_decode(spark, fleet), expected)


def test_field_drift_matches_brute_force(spark, fleet, polls):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    polls_by_field = defaultdict(list)
    for poll in polls:
        for response in filter(None, poll["responses"] or []):
            data = brute_force.get_nested(brute_force.document(response), "data")
            if response["endpoint"] is not None and isinstance(data, dict):
                for field, value in data.items():
                    polls_by_field[
                        response["endpoint"],
                        field,
                        json_types.get(type(value), "number"),
                    ].append(poll)
    expected = [
        {
            **dict(zip(("endpoint", "field", "json_type"), key)),
            "responses": len(field_polls),
            "inverters": len({poll["inverter_sn"] for poll in field_polls}),
            "first_seen": field_polls[0]["time"],
            "last_seen": field_polls[-1]["time"],
        }
        for key, field_polls in polls_by_field.items()
    ]
    assert_same_rows(queries.payload_field_drift(spark, fleet), expected)


@pytest.mark.parametrize(
    ("measure", "words", "expected"),
    [
        ("grid_power", [32767, 32768, 65535], ["32767", "-32768", "-1"]),
        ("load_power", [65535], ["65535"]),
        ("battery_current", [65036], ["-5"]),
        ("inverter_temp", [900, 901, 1000, 1001, 1250], ["90", "0", "0", "0.1", "25"]),
        ("battery_temp", [0, 950, 1000, 1237], [None, None, None, "23.7"]),
    ],
)
def test_decodes_register_words(spark, measure, words, expected):
    (register,) = modbus.load_registers(
        lookups.register_map(spark).filter(f"measure = '{measure}'")
    )
    rows = [
        {"poll_id": n, "registers": [{"address": register.address, "raw": word}]}
        for n, word in enumerate(words)
    ]
    decoded_df = modbus.decode_polls(
        make_df(spark, rows, schemas.MODBUS_POLLS), [register]
    )
    assert collect_sorted_values(decoded_df, "poll_id", measure, "poll_success") == [
        (n, text and Decimal(text), True) for n, text in enumerate(expected)
    ]


def test_numeric_zero_uses_fallback_but_string_zero_does_not(spark):
    def make_poll(poll_id, ppv, load):
        flow = {"pv": [{"power": 500}], "loadOrEpsPower": 300}
        payloads = {
            "flow": flow,
            "input": {"pvIV": [{"pvNo": 1, "ppv": ppv}]},
            "load": load,
        }
        responses = [
            {"endpoint": name, "status": 200, "body": json.dumps({"data": x})}
            for name, x in payloads.items()
        ]
        return {"poll_id": poll_id, "responses": responses}

    rows = [
        make_poll(1, 0, {}),
        make_poll(2, "0.0", {"totalPower": 0}),
        make_poll(3, "bad", {"totalPower": 0, "upsPowerTotal": 7}),
    ]
    measures_df = cloud.normalise_polls(make_df(spark, rows, schemas.CLOUD_POLLS))
    assert collect_sorted_values(measures_df, "poll_id", "pv1_power", "load_power") == [
        (1, 500, 300),
        (2, 0, None),
        (3, None, 7),
    ]


def test_ingest_is_idempotent_after_failure_or_rerun(spark, tmp_path):
    rows = [
        {
            "poll_id": n,
            "time": START + timedelta(hours=8 * n),
            "dongle_serial": 1 + n % 2,
        }
        for n in range(4)
    ]
    rows += [
        {"poll_id": 9, "time": None, "dongle_serial": 1},
        {"poll_id": None, "time": START, "dongle_serial": 1},
    ]
    landed_df = make_df(spark, rows + rows[:2], schemas.MODBUS_POLLS)
    rules = loader.ValidationRules.of(
        loader.MODBUS, Fleet(spark, write_tables(tmp_path / "registry", sites=[site()]))
    )
    store = Store(spark, tmp_path / "store")

    with failing_publish("quarantine"):
        loader.ingest(store, loader.MODBUS, landed_df, rules)
    loader.ingest(store, loader.MODBUS, landed_df, rules)
    versions = store.readings.version(), store.quarantine.version()
    loader.ingest(store, loader.MODBUS, landed_df, rules)

    assert (store.readings.version(), store.quarantine.version()) == versions
    assert collect_sorted_values(store.readings.read(), "poll_id") == [0, 2]
    quarantined = collect_sorted_values(
        store.quarantine.read(), "record_id", "reason", "raw"
    )
    expected_reasons = [
        (None, "incomplete"),
        (1, "not_registered"),
        (3, "not_registered"),
        (9, "incomplete"),
    ]
    assert [row[:2] for row in quarantined] == expected_reasons
    assert json.loads(quarantined[1][2]) == {
        "poll_id": 1,
        "time": "2025-03-10T18:00:00.000000Z",
        "dongle_serial": 2,
    }


def test_rejects_register_map_with_unknown_measures(spark):
    with pytest.raises(ValueError, match="distinct measures"):
        modbus.load_registers(
            lookups.register_map(spark).replace("ct_power", "fan_speed")
        )
