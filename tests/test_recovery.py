"""Tests for late-arriving, corrupt and retried input. All payloads and corrupt files are synthetic."""

import json
import re
from dataclasses import replace
from datetime import datetime, timedelta
from unittest import mock

import pytest

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.plans.dashboard import queries as dashboard
from sunledger.plans.ingest import loader, queries, recovery, weather
from sunledger.plans.ingest.temperature_history import TemperatureHistory
from sunledger.settings import Settings
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet
from sunledger.sources.store import Store
from sunledger.sql_specs import load_sql_spec
from sunledger.streaming.collector import Collector, CollectorSettings
from sunledger.streaming.queries import feeds_to_dashboard
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    expected_outcome,
    failing_publish,
    make_df,
    write_landing_file,
    read_rows,
    collect_rows,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)

START = utc("2025-03-10 10:00")
SITES = [
    site(latitude=0, longitude=0),
    site("Cloudy", source_type="sunsynk", sunsynk_plant_id="1"),
]


def fetch(seconds, temp_c=20):
    response = {
        "status": 200,
        "body": json.dumps({"current": {"temperature_2m": temp_c}}),
    }
    return {
        "fetch_id": seconds,
        "time": START + timedelta(seconds=seconds),
        "site_name": "Home",
        **response,
    }


def cloud_poll(minute, records=({"value": 40},), endpoint="temp"):
    response = {
        "endpoint": endpoint,
        "status": 200,
        "body": json.dumps({"data": {"infos": [{"records": records}]}}),
    }
    device = {"site_name": "Cloudy", "inverter_sn": "S1"}
    return {
        "poll_id": minute,
        "time": START + timedelta(minutes=minute),
        **device,
        "responses": [response],
    }


@pytest.fixture
def registry(tmp_path):
    return write_tables(tmp_path / "registry", sites=SITES, cloud_plants=[])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def ingest(spark, store, registry):
    def run(feed, records):
        rules = loader.ValidationRules.of(feed, Fleet(spark, registry))
        loader.ingest(store, feed, make_df(spark, records, feed.landed_schema), rules)

    return run


def test_incremental_ingest_validates_only_new_fetches_against_accepted_fetches(
    store, ingest
):
    first_batch = [fetch(600), fetch(5000, temp_c=1e9)]
    ingest(loader.WEATHER, first_batch)
    with mock.patch.object(
        weather, "decoded_once", wraps=weather.decoded_once
    ) as decode_spy:
        ingest(
            loader.WEATHER,
            first_batch + [fetch(540), fetch(-300), fetch(4200), fetch(5900)],
        )
    assert collect_sorted_values(decode_spy.call_args.args[0], "fetch_id") == [
        -300,
        540,
        4200,
        5900,
    ]
    assert collect_sorted_values(store.weather.read(), "fetch_id") == [-300, 600, 5900]
    quarantined = collect_sorted_values(store.quarantine.read(), "record_id", "reason")
    assert quarantined == [(540, "too_soon"), (4200, "too_soon"), (5000, "overflow")]


def test_poll_counts_resume_after_failure_and_include_late_polls(store, ingest):
    ingest(loader.CLOUD, map(cloud_poll, range(10, 13)))
    with failing_publish("solar_readings"):
        ingest(loader.CLOUD, map(cloud_poll, range(6, 17)))
    ingest(loader.CLOUD, map(cloud_poll, range(6, 17)))
    assert collect_sorted_values(
        store.readings.read().dropna(subset="inverter_temp"), "poll_id"
    ) == [8, 10, 16]


def test_collector_stores_late_fetches_at_minimum_batch_size_and_quarantines_corrupt_files(
    spark, registry, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "weather_fetches", [fetch(7200)])
    write_landing_file(landing_dir, "cloud_polls", [cloud_poll(1)])
    write_landing_file(
        landing_dir / "modbus_polls" / "a [b] 100%",
        "modbus_polls",
        [{"poll_id": 1, "time": START, "dongle_serial": 1}],
    )
    (valid_file,) = landing_dir.glob("modbus_polls/**/*.parquet")
    (landing_dir / "modbus_polls" / "cut.parquet").write_bytes(
        valid_file.read_bytes()[:200]
    )
    (landing_dir / "modbus_polls" / "garbled.parquet").write_bytes(
        b"PAR1" + b"\xff" * 60 + valid_file.read_bytes()[64:]
    )
    settings = CollectorSettings(
        str(landing_dir), registry, f"{tmp_path}/store", cycle_s=None, merge_fan_in=2
    )
    Collector(spark, settings).run()
    write_landing_file(landing_dir, "weather_fetches", [fetch(0), fetch(3600)])
    write_landing_file(landing_dir, "weather_fetches", [fetch(6500)])
    collector = Collector(spark, replace(settings, max_batch_bytes=1))
    collector.run()

    store = collector.store
    assert (
        collect_sorted_values(store.weather.read(), "fetch_id") == [0, 3600, 7200]
        and len(store.weather.live_folders()) == 1
    )
    assert collect_sorted_values(store.readings.read(), "site_name") == [
        "Cloudy",
        "Home",
    ]
    *file_rows, throttled_row = collect_sorted_values(
        store.quarantine.read(), "feed", "reason", "raw"
    )
    quarantined_files = [
        (feed, reason, json.loads(raw)["path"].rpartition("/")[2])
        for feed, reason, raw in file_rows
    ]
    assert quarantined_files == [
        ("modbus", "unreadable", name) for name in ("cut.parquet", "garbled.parquet")
    ]
    assert throttled_row[:2] == ("weather", "too_soon")


def test_retry_is_idempotent_after_failure_or_rerun(
    spark, store, registry, ingest, tmp_path
):
    write_tables(tmp_path / "registry", sites=[site()])
    ingest(
        loader.WEATHER,
        [fetch(0), fetch(600), fetch(900), {**fetch(7), "site_name": "Elsewhere"}],
    )
    rules = loader.ValidationRules.of(
        loader.WEATHER, Fleet(spark, write_tables(tmp_path / "located", sites=SITES))
    )
    with failing_publish("quarantine"):
        recovery.retry_unregistered(store, loader.WEATHER, rules)
    for _ in range(2):
        recovery.retry_unregistered(store, loader.WEATHER, rules)
        assert collect_sorted_values(store.weather.read(), "fetch_id") == [0, 900]
        assert collect_sorted_values(
            store.quarantine.read(), "record_id", "reason"
        ) == [(7, "not_registered"), (600, "too_soon")]


def test_quarantine_replay_matches_brute_force_with_merged_registry(
    spark, fleet, fleet_db, outcome, tmp_path
):
    retried_keys = {
        (row["feed"], row["record_id"])
        for row in outcome.refused
        if row["reason"] == "not_registered"
    }
    tables = {name: read_rows(fleet, name) for name in ("cloud_plants", "register_map")}
    for feed in loader.FEEDS:
        landed_rows = read_rows(fleet, feed.landed_table)
        tables[feed.landed_table] = [
            row
            for row in landed_rows
            if (feed.name, row[feed.id_column]) in retried_keys
        ]
    merged_sites = collect_rows(
        fleet_db.sql(load_sql_spec("registry_merge")).to_arrow_table()
    )
    expected = expected_outcome(
        write_tables(tmp_path, sites=merged_sites, **tables)
    ).account()
    assert any(row["stored_for"] for row in expected)
    assert_same_rows(queries.quarantine_replay(spark, fleet), expected)


def test_each_cycle_reports_on_history_plus_records_ingested_so_far(
    spark, fleet, outcome, tmp_path
):
    stored = outcome.stored
    new_rows = {
        "solar_readings": stored["modbus"] + stored["cloud"],
        "weather_readings": stored["weather"],
    }
    history = {
        name: read_rows(fleet, name) for name in (*new_rows, "sites", "weather_codes")
    }
    history_end = max(row["time"] for row in history["solar_readings"])
    sql = f"""
        SELECT site_name, (SELECT max(time) FROM solar_readings) AS as_of, solar_w, batt_w, grid_w, load_w, soc, age_s,
               flow.has_data, load_kwh, grid_kwh, month_pv_kwh, month_grid_kwh, last_updated, temp_c
        FROM ({load_sql_spec("live_flow")}) flow
        JOIN ({load_sql_spec("today_energy")}) USING (site_name)
        JOIN ({load_sql_spec("monthly_report")}) USING (site_name)
        LEFT JOIN ({load_sql_spec("latest_weather")}) USING (site_name)
    """
    report_df = feeds_to_dashboard(spark, fleet)
    for cycle, cutoff in (
        (1, history_end + timedelta(hours=6)),
        (2, history_end + timedelta(days=9999)),
    ):
        snapshot = {
            name: history[name] + [row for row in rows if row["time"] <= cutoff]
            for name, rows in new_rows.items()
        }
        data_dir = write_tables(tmp_path / str(cycle), **history | snapshot)
        actual_df = report_df.filter(f"cycle = {cycle}")
        expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
        assert_same_rows(actual_df.select(*expected.column_names), expected)
        status_df = dashboard.live_status(spark, data_dir).select(
            "site_name", "severity", "hours_left", "minutes_left"
        )
        assert_same_rows(
            actual_df.dropna(subset="severity").select(*status_df.columns), status_df
        )
        labels_df = dashboard.report_labels(
            spark, data_dir, Settings(tariff="block")
        ).select("site_name", "savings")
        assert_same_rows(
            actual_df.selectExpr("site_name", "'R' || savings AS savings"), labels_df
        )


def test_temperature_history_matches_brute_force(spark, fleet):
    points = {}
    for poll in brute_force.deduplicate_and_sort(
        read_rows(fleet, "cloud_polls"), "poll_id"
    ):
        for endpoint in ("dc_temp", "temp", "ac_temp"):
            document = brute_force.document(
                brute_force.get_first_response(poll, endpoint)
            )
            records = brute_force.get_nested(document, "data", "infos", 0, "records")
            for record in records if isinstance(records, list) else []:
                time = str(brute_force.get_nested(record, "time"))
                value = brute_force.number(brute_force.get_nested(record, "value"))
                if (
                    re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", time)
                    and (value or 0) > 0
                ):
                    timestamp = datetime.fromisoformat(time).replace(
                        tzinfo=brute_force.LOCAL_TZ
                    )
                    points.setdefault(
                        (poll["site_name"], poll["inverter_sn"], timestamp), {}
                    )[endpoint] = value
    expected = [
        dict(zip(("site_name", "inverter_sn", "time"), key))
        | {
            "dc_temp": temps.get("dc_temp"),
            "inverter_temp": temps.get("temp", temps.get("ac_temp")),
        }
        for key, temps in points.items()
    ]
    assert len(expected) > 100
    assert_same_rows(queries.cloud_history_backfill(spark, fleet), expected)


def test_temperature_merge_keeps_latest_poll_regardless_of_load_order(spark, tmp_path):
    def make_point(time, value):
        return {"time": f"2025-03-10 {time}", "value": value}

    invalid_points = [
        make_point("24:00:00", 1),
        make_point("08:00:60", 1),
        make_point("08:10", 1),
        make_point("08:15:00", 0),
        7,
    ]
    invalid_points.append({"time": "2025-02-30 08:00:00", "value": 1})
    newer_poll = cloud_poll(
        9,
        [make_point("08:00:00", 30), make_point("08:00:00", " 31.5 "), *invalid_points],
    )
    older_poll = cloud_poll(1, [make_point("08:00:00", 99), make_point("08:05:00", 20)])
    history = TemperatureHistory(spark, str(tmp_path), DEFAULT_ZONE)
    for poll in (newer_poll, older_poll):
        history.merge(make_df(spark, [poll], schemas.CLOUD_POLLS))
    version = history.table.version()
    history.merge(make_df(spark, [older_poll, newer_poll], schemas.CLOUD_POLLS))
    assert history.table.version() == version
    series = collect_sorted_values(history.read(), "time", "inverter_temp")
    assert series == [(utc("2025-03-10 06:00"), 31.5), (utc("2025-03-10 06:05"), 20)]
