"""Tests that jobs that modify a store are idempotent and safe to interrupt."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import chain, pairwise
from pathlib import Path
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.operators.periods import STORED_DAY
from sunledger.plans.registry import upkeep
from sunledger.plans.registry.history import build_registry_history
from sunledger.plans.upkeep.adoption import bootstrap_table
from sunledger.plans.upkeep.backfill import VerificationError, backfill
from sunledger.plans.upkeep.daily_rollup import DailyRollup
from sunledger.plans.upkeep.rewrite import compact_readings
from sunledger.sources import schemas
from sunledger.sources.store import Store
from sunledger.sources.table import Table
from tests.support import (
    failing_publish,
    make_df,
    reading,
    site,
    utc,
    collect_sorted_values,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def make_changes_df(spark, *changes):
    start = utc("2025-03-01")
    rows = [
        {
            "change_id": n,
            "changed_at": start + timedelta(minutes=n),
            "kind": kind,
            "site_name": name,
            **fields,
        }
        for n, (kind, name, fields) in enumerate(changes)
    ]
    return make_df(spark, rows, schemas.SITE_CHANGES)


ADD_SITE_FIELDS = {"display_name": "Added", "source_type": "deye"}


def test_initialize_store_preserves_existing_sites_and_is_idempotent(spark, store):
    store.sites.append(make_df(spark, [site("Home", id=7)], schemas.SITES))
    changes_df = make_changes_df(
        spark,
        ("add", "Home", ADD_SITE_FIELDS),
        ("add", "Barn", ADD_SITE_FIELDS),
        ("add", "Shed", {}),
    )
    upkeep.initialize_store(store, changes_df)
    tables = store.sites, store.readings, store.weather
    versions = [table.version() for table in tables]
    upkeep.initialize_store(store, changes_df)
    assert [table.version() for table in tables] == versions
    registered_sites = collect_sorted_values(
        store.sites.read(), "id", "site_name", "display_name"
    )
    assert registered_sites == [(7, "Home", "Home"), (8, "Barn", "Added")]
    assert store.weather.read().drop(STORED_DAY).columns == schemas.WEATHER.names


@pytest.mark.parametrize(
    ("second", "fault"),
    [
        (site("Home", id=2), "a repeated site_name"),
        (site("Barn", id=2, source_type="Deye"), "an unknown vendor"),
        (site("Barn", id=2, enabled=None), "a missing required value"),
    ],
)
def test_bootstrap_rejects_registry_with_constraint_violation(
    spark, store, second, fault
):
    with pytest.raises(VerificationError, match=fault):
        bootstrap_table(
            store, "sites", make_df(spark, [site("Home"), second], schemas.SITES)
        )
    assert not store.sites.exists()


def test_merge_applies_each_change_once_even_after_failure(spark, store):
    upkeep.initialize_store(store)
    changes = [("enable", "Barn", {"enabled": False}), ("add", "Barn", ADD_SITE_FIELDS)]
    with failing_publish("sites"):
        upkeep.merge_changes(store, make_changes_df(spark, *changes))
    assert store.sites.read().isEmpty()
    upkeep.merge_changes(store, make_changes_df(spark, *changes))
    upkeep.merge_changes(
        store,
        make_changes_df(spark, *changes, ("locate", "Barn", {"location": "Hill"})),
    )
    merged = collect_sorted_values(
        store.sites.read(), "enabled", "location", "updated_at"
    )
    assert merged == [(True, "Hill", utc("2025-03-01 00:02"))]


def test_rerunning_migration_preserves_weather_data(spark, store):
    old_schema = schemas.drop_fields(schemas.SITES, "latitude", "longitude")
    store.sites.append(make_df(spark, [site("Home"), site("Barn")], old_schema))
    coordinates = {"latitude": -26.5, "longitude": 0}
    changes_df = make_changes_df(
        spark, ("locate", "Home", coordinates), ("enable", "Barn", {"enabled": False})
    )
    upkeep.migrate_to_weather(store, changes_df)
    store.weather.append(
        make_df(
            spark, [{"time": utc("2025-03-01"), "site_name": "Home"}], schemas.WEATHER
        )
    )
    upkeep.migrate_to_weather(store, changes_df)
    report_df = upkeep.build_migration_report(store.sites.read(), changes_df)
    columns = ["site_name", "enabled", "latitude", "relocated"]
    assert collect_sorted_values(report_df, *columns) == [
        ("Barn", True, None, False),
        ("Home", True, Decimal("-26.5"), True),
    ]
    assert store.weather.read().count() == 1


def test_backfill_is_idempotent(spark, store):
    existing_row = reading("2025-02-20 08:00", load_power=1)
    store.readings.append(
        make_df(spark, [existing_row, existing_row], schemas.READINGS)
    )
    legacy_rows = [
        reading("2025-02-19 08:00", load_power=watts) for watts in (None, 3, 2)
    ] + [{**existing_row, "load_power": 9}]
    legacy_df = make_df(spark, legacy_rows, schemas.LEGACY_READINGS)
    with failing_publish("solar_readings"):
        backfill(legacy_df, store.readings, "Home", "deye")
    for _ in range(2):
        assert backfill(legacy_df, store.readings, "Home", "deye").polls == 2
    assert backfill(legacy_df.limit(0), store.readings, "Home", "deye").polls == 0
    assert collect_sorted_values(store.readings.read(), "load_power") == [1, 1, 3]


def test_backfill_verification_detects_missing_rows(spark, store):
    legacy_df = make_df(spark, [reading("2025-02-19 08:00")], schemas.LEGACY_READINGS)
    with mock.patch.object(Table, "append"), pytest.raises(VerificationError):
        backfill(legacy_df, store.readings, "Home", "deye")


@pytest.mark.parametrize(
    ("step_s", "days", "shuffled"), [(2, 1, False), (60, 30, True)]
)
def test_bulk_load_rebalances_only_to_avoid_small_files(
    spark, store, step_s, days, shuffled
):
    weather_df = spark.range(42_000, numPartitions=3).selectExpr(
        f"timestamp_seconds(1740780000 + id * 11 % 42000 * {step_s}) AS time",
        "'Home' AS site_name",
    )
    with mock.patch.object(
        type(weather_df), "hint", autospec=True, side_effect=type(weather_df).hint
    ) as mock_hint:
        store.weather.load(weather_df)
    assert mock_hint.called == shuffled
    assert len(store.weather.version().partitions) == days
    assert collect_sorted_values(store.weather.read(), "time") == collect_sorted_values(
        weather_df, "time"
    )
    for file in Path(store.weather.path).rglob("*.parquet"):
        stored_times = pq.ParquetFile(file).read(["time"])["time"].to_pylist()
        assert stored_times == sorted(stored_times)


def test_compaction_removes_only_exact_duplicates_in_given_days(spark, store):
    first = reading("2025-03-01 21:59", load_power=1)
    second = reading("2025-03-01 22:00", load_power=1)
    for _ in range(2):
        store.readings.append(
            make_df(
                spark, [first, {**first, "load_power": None}, second], schemas.READINGS
            )
        )
    columns = ["local_day", "rows_in", "rows_out"]
    assert collect_sorted_values(
        compact_readings(store, [date(2025, 3, 1)]), *columns
    ) == [(date(2025, 3, 1), 4, 2)]
    assert collect_sorted_values(compact_readings(store), *columns) == [
        (date(2025, 3, 1), 2, 2),
        (date(2025, 3, 2), 2, 1),
    ]


def test_compaction_splits_large_partition_into_balanced_sorted_ranges(spark, store):
    times_df = spark.range(600_000).selectExpr(
        "timestamp_millis(1740816000000 + id * 7 % 300000) AS time"
    )
    template_df = make_df(spark, [reading("2025-03-01 08:00")], schemas.READINGS).drop(
        "time"
    )
    counts_df = compact_readings(
        store, source=times_df.crossJoin(template_df.hint("broadcast"))
    )
    assert collect_sorted_values(counts_df, "rows_in", "rows_out") == [
        (600_000, 300_000)
    ]
    time_columns = [
        pq.ParquetFile(file).read(["time"])["time"]
        for file in Path(store.readings.path).rglob("*.parquet")
    ]
    ranges = sorted(column.cast("int64").to_pylist() for column in time_columns)
    assert 2 * max(map(len, ranges)) <= 300_000
    assert all(earlier < later for earlier, later in pairwise(chain(*ranges)))


def test_compaction_that_loses_rows_is_not_committed(spark, store):
    store.readings.append(
        make_df(spark, [reading("2025-03-01 08:00")], schemas.READINGS)
    )
    with mock.patch.object(Table, "_write", return_value=[]), pytest.raises(
        VerificationError
    ):
        compact_readings(store)
    assert store.readings.read().count() == 1


def test_rollup_rewrites_only_affected_days_and_is_idempotent(spark, tmp_path):
    def load(*rows):
        rollup.refresh(make_df(spark, rows, schemas.READINGS))

    rollup = DailyRollup(spark, str(tmp_path), DEFAULT_ZONE)
    noon_reading = reading("2025-03-02 10:00", daily_pv_energy=5)
    load(
        reading("2025-03-01 10:00"),
        noon_reading,
        reading("2025-03-02 10:00", inverter="B"),
    )
    unaffected_folders = rollup.table.version().folders_of([date(2025, 3, 1)])
    late_reading = reading("2025-03-02 08:00", daily_pv_energy=9)
    with failing_publish("inverter_days"):
        load(late_reading, noon_reading)
    load(late_reading, noon_reading)
    files = sorted(tmp_path.rglob("*"))
    load(late_reading, noon_reading)
    assert sorted(tmp_path.rglob("*")) == files
    assert rollup.table.version().folders_of([date(2025, 3, 1)]) == unaffected_folders
    assert collect_sorted_values(
        rollup.read(), "local_day", "inverter_name", "polls", "pv_kwh"
    ) == [
        (date(2025, 3, 1), "A", 1, None),
        (date(2025, 3, 2), "A", 2, 5),
        (date(2025, 3, 2), "B", 1, None),
    ]


@pytest.mark.parametrize("step", [1, -1], ids=["merge first", "migration first"])
def test_merge_and_migration_set_all_site_coordinates_in_either_order(
    spark, store, step
):
    store.sites.append(
        make_df(spark, [site()], schemas.SITES).drop("latitude", "longitude")
    )
    changes = [
        ("locate", "Home", {"latitude": 1}),
        ("add", "Barn", ADD_SITE_FIELDS),
        ("locate", "Barn", {"latitude": 2}),
    ]
    for job in [upkeep.merge_changes, upkeep.migrate_to_weather][::step]:
        job(store, make_changes_df(spark, *changes))
    assert collect_sorted_values(store.sites.read(), "site_name", "latitude") == [
        ("Barn", 2),
        ("Home", 1),
    ]


def test_long_registry_history_propagates_changes_across_slices(spark):
    rng = Random(0)
    serials = ["first"] * 40
    changes = []
    expected = [(1, list(serials))]
    for i in range(150):
        inverter_index = rng.randrange(40)
        serials[inverter_index] = f"S{i}"
        changes.append(
            (
                "serial",
                "Home",
                {
                    "inverter_index": inverter_index,
                    "inverter_sn": serials[inverter_index],
                },
            )
        )
        expected.append((i + 2, list(serials)))
    sites_df = make_df(
        spark, [site(inverters=[{"inverter_sn": "first"}] * 40)], schemas.SITES
    )
    assert (
        collect_sorted_values(
            build_registry_history(sites_df, make_changes_df(spark, *changes)),
            "version",
            "serials",
        )
        == expected
    )
