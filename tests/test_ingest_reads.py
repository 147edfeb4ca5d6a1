"""Tests for how many times ingestion scans its input. All records and corrupt files are synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from sunledger.operators.spacing import throttle_events
from sunledger.plans.ingest import loader, recovery, weather
from sunledger.plans.ingest.poll_counter import PollCounter
from sunledger.sources import landed, schemas
from sunledger.sources.fleet import Fleet, read_table
from sunledger.sources.store import Store
from sunledger.sources.table import Table
from sunledger.streaming.collector import Collector, CollectorSettings
from tests.support import (
    make_df,
    write_landing_file,
    reading,
    get_scan_row_counts,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)

START = utc("2025-03-10 10:00")


def fetch(minute, **overrides):
    response = {"status": 200, "body": '{"current": {"temperature_2m": 20}}'}
    return {
        "fetch_id": minute,
        "time": START + timedelta(minutes=minute),
        "site_name": "Home",
        **response,
        **overrides,
    }


@pytest.fixture
def sound_files(tmp_path):
    for minute in range(8):
        write_landing_file(
            tmp_path, "weather_fetches", [fetch(minute)] if minute else []
        )
    return [f"file:{path}" for path in tmp_path.rglob("*.parquet")]


def write_corrupt_file(path):
    path.write_text("PAR1")
    return f"file:{path}"


def test_one_corrupt_file_causes_one_extra_read_of_valid_files(
    spark, tmp_path, sound_files
):
    corrupt_file = write_corrupt_file(tmp_path / "cut [1] 100%.parquet")
    with mock.patch.object(landed, "_unreadable", wraps=landed._unreadable) as read_spy:
        records_df, unreadable_files = landed.read_landed_files(
            spark, [*sound_files, corrupt_file], schemas.WEATHER_FETCHES
        )
    assert unreadable_files == [corrupt_file] and records_df.count() == 7
    assert (
        max(
            sum(path in call.args[1] for call in read_spy.call_args_list)
            for path in sound_files
        )
        == 2
    )


def test_detects_all_corrupt_files_sharing_a_prefix_with_valid_files(
    spark, tmp_path, sound_files
):
    corrupt_files = sorted(
        write_corrupt_file(path.with_suffix(".parquet.1"))
        for path in list(tmp_path.rglob("*.parquet"))[:2]
    )
    records_df, unreadable_files = landed.read_landed_files(
        spark, sound_files + corrupt_files, schemas.WEATHER_FETCHES
    )
    assert unreadable_files == corrupt_files and records_df.count() == 7


def test_ingest_skips_date_spans_without_dated_history_and_repartitions_before_join(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    feed = loader.WEATHER
    registry = write_tables(
        tmp_path / "registry", sites=[site(latitude=0, longitude=0)]
    )
    rules = loader.ValidationRules.of(feed, Fleet(spark, registry))
    loader.ensure_tables(store, loader.MODBUS)
    loader.read_landed_records(
        store, feed, [write_corrupt_file(tmp_path / "cut.parquet")]
    )
    first_batch = [
        fetch(0),
        fetch(0),
        fetch(1, time=None),
        fetch(2, site_name=None),
        fetch(3, fetch_id=None),
    ]
    with (
        mock.patch.object(
            loader, "daily_spans", wraps=loader.daily_spans
        ) as daily_spans_spy,
        mock.patch.object(loader, "spread", wraps=loader.spread) as spread_spy,
    ):
        for records in (first_batch, [*first_batch, fetch(30)]):
            loader.ingest(
                store,
                feed,
                batch_df := make_df(spark, records, feed.landed_schema),
                rules,
            )
    outcomes = collect_sorted_values(
        recovery.get_record_outcomes(store), "record_id", "reason"
    )
    assert outcomes == [
        (None, "too_soon"),
        (0, None),
        (1, "incomplete"),
        (2, "not_registered"),
        (30, None),
    ]
    assert (store.weather.read().count(), store.quarantine.read().count()) == (2, 4)
    assert daily_spans_spy.call_count == 1 and spread_spy.call_args.args[0] is batch_df


def test_unreadable_file_is_quarantined_once_per_feed_without_join(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    first_file, second_file = (
        write_corrupt_file(tmp_path / name)
        for name in ("first.parquet", "second.parquet")
    )
    with mock.patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        for files in ([first_file], [first_file], [first_file, second_file]):
            loader.read_landed_records(store, loader.WEATHER, files)
        loader.read_landed_records(store, loader.CLOUD, [first_file])
    assert collect_sorted_values(store.quarantine.read(), "feed") == [
        "cloud",
        "weather",
        "weather",
    ]
    assert [
        get_scan_row_counts(call.args[1]) for call in append_spy.call_args_list
    ] == [[1]] * 3


def test_late_fetches_are_anti_joined_with_accepted_fetches_once(spark):
    invalid_fetches = [
        fetch(30, fetch_id=None),
        fetch(7, time=None),
        fetch(8, site_name=None),
    ]
    invalid_fetches.append(fetch(30, fetch_id=1, decodes=False))
    rows = [
        {"decodes": True, **row}
        for row in (
            fetch(5),
            fetch(30),
            fetch(30),
            fetch(40),
            fetch(45),
            *invalid_fetches,
        )
    ]
    decoded_df = make_df(
        spark, rows, "fetch_id long, time timestamp, site_name string, decodes boolean"
    )
    accepted_df = weather.throttle_fetches(
        decoded_df, make_df(spark, [fetch(0)], "site_name string, time timestamp")
    )
    assert collect_sorted_values(accepted_df, "fetch_id") == [30, 45]
    plan = accepted_df._jdf.queryExecution().optimizedPlan().toString()
    # `throttle_events` references its input twice in the logical plan but scans it only once.
    assert plan.count("LeftAnti") == 2


def test_throttle_events_scans_input_once(spark, tmp_path):
    fetches = [fetch(0), fetch(0), fetch(5), fetch(20), fetch(40, site_name=None)]
    events_df = read_table(
        spark, write_tables(tmp_path, weather_fetches=fetches), "weather_fetches"
    )
    throttled_df = throttle_events(events_df, ["site_name"], 900)
    assert collect_sorted_values(throttled_df, "site_name", "time") == [
        ("Home", START),
        ("Home", START + timedelta(minutes=20)),
    ]
    assert len(get_scan_row_counts(throttled_df)) == 1


def test_previous_polls_are_counted_once_per_batch(spark, tmp_path):
    def make_polls(*poll_ids):
        rows = [
            {
                "poll_id": n,
                "time": START,
                "site_name": "Home" if n else None,
                "inverter_sn": "S1",
            }
            for n in poll_ids
        ]
        return make_df(spark, rows, schemas.CLOUD_POLLS)

    counter = PollCounter(spark, str(tmp_path))
    counter.number(make_polls(0, 11, 12))
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        assert collect_sorted_values(
            counter.number(make_polls(0, 12, 13)), "poll_id", "poll_number"
        ) == [(12, 2), (13, 3)]
    assert len(get_scan_row_counts(replace_spy.call_args.args[1])) == 3


def test_record_outcomes_scan_readings_once_for_both_vendors(spark, tmp_path):
    store = Store(spark, tmp_path)
    for feed in loader.FEEDS:
        loader.ensure_tables(store, feed)
    sources = [
        (1, "deye"),
        (1, "deye"),
        (1, "sunsynk"),
        (None, "deye"),
        (2, "other"),
        (3, None),
    ]
    rows = [
        reading(START, poll_id=poll_id, source_type=vendor)
        for poll_id, vendor in sources
    ]
    store.readings.append(make_df(spark, rows, loader.MODBUS.stored_schema))
    outcomes_df = recovery.get_record_outcomes(store)
    assert collect_sorted_values(outcomes_df, *recovery.RECORD_KEYS, "stored_for") == [
        ("cloud", 1, ["Home"]),
        ("modbus", 1, ["Home"] * 2),
    ]
    assert len(get_scan_row_counts(outcomes_df)) == 1


def test_collector_checks_for_empty_batch_only_without_timestamped_records(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    registry = write_tables(tmp_path / "registry", sites=[site()])
    write_landing_file(landing_dir, "weather_fetches", [fetch(0, fetch_id=None)] * 2)
    write_landing_file(
        landing_dir, "modbus_polls", [{"poll_id": 1, "time": None, "dongle_serial": 1}]
    )
    write_landing_file(landing_dir, "cloud_polls", [])
    collector = Collector(
        spark,
        CollectorSettings(
            str(landing_dir), registry, f"{tmp_path}/store", cycle_s=None
        ),
    )
    collector.store.readings.append(make_df(spark, [reading(START)], schemas.READINGS))
    collector.store.weather.append(
        history_df := make_df(spark, [fetch(0)], schemas.WEATHER)
    )
    with (
        mock.patch.object(
            type(history_df), "take", autospec=True, side_effect=type(history_df).take
        ) as take_spy,
        mock.patch.object(loader, "ingest", wraps=loader.ingest) as ingest_spy,
        mock.patch.object(
            loader, "daily_spans", wraps=loader.daily_spans
        ) as daily_spans_spy,
    ):
        collector.run()
    assert collect_sorted_values(
        collector.store.quarantine.read(), "feed", "record_id"
    ) == [("modbus", 1), ("weather", None)]
    assert {call.args[1] for call in ingest_spy.call_args_list} == {
        loader.MODBUS,
        loader.WEATHER,
    }
    assert ["fetch_id"] not in [
        call.args[0].columns for call in take_spy.call_args_list
    ]
    assert daily_spans_spy.call_count == len(loader.FEEDS)
