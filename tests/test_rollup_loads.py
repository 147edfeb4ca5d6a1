"""Tests for the daily rollup's incremental loads: table reads and edge cases. All readings are synthetic."""

from unittest import mock

import pytest

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.plans.upkeep.daily_rollup import DailyRollup
from sunledger.sources import schemas
from sunledger.sources.table import Table
from tests.support import failing_publish, make_df, reading, collect_sorted_values

NOON = "2025-03-02 10:00"
LATER = "2025-03-02 11:00"


@pytest.fixture
def rollup(spark, tmp_path):
    return DailyRollup(spark, str(tmp_path), DEFAULT_ZONE)


@pytest.fixture
def load(spark, rollup):
    return lambda *rows: rollup.refresh(make_df(spark, rows, schemas.READINGS))


def test_load_reads_stored_polls_at_most_once(rollup, load):
    with mock.patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as mock_read:
        load(reading(NOON, load_power=5))
        load(
            reading(NOON, load_power=3, daily_pv_energy=2),
            reading(LATER),
            reading(LATER),
        )
    assert (
        sum(call.args[0].path.endswith("/polls") for call in mock_read.call_args_list)
        == 1
    )
    assert collect_sorted_values(rollup.read(), "polls", "pv_kwh", "max_load_w") == [
        (2, 2, 5)
    ]


def test_existing_poll_is_updated_only_by_higher_value(rollup, load):
    load(reading(NOON, load_power=5))
    with failing_publish("polls"):
        load(reading(NOON, load_power=7))
    load(reading(NOON, load_power=7))
    version = rollup.table.version()
    load(reading(NOON, load_power=6), reading(NOON))
    assert rollup.table.version() == version
    assert collect_sorted_values(rollup.read(), "polls", "max_load_w") == [(1, 7)]


def test_empty_load_adds_no_rows_and_null_keys_do_not_match_across_loads(rollup, load):
    load()
    assert rollup.read().isEmpty()
    load(reading(NOON, site=None), reading(NOON, site=None), reading(None))
    load(reading(NOON, site=None), reading(LATER, site=None), reading(None))
    assert collect_sorted_values(rollup.read(), "site_name", "polls") == [
        (None, 1),
        (None, 2),
        ("Home", 1),
        ("Home", 1),
    ]


def test_initial_load_skips_scan_for_date_partitions(rollup, load):
    with mock.patch.object(
        Table, "partitions_of", autospec=True, side_effect=Table.partitions_of
    ) as mock_partitions_of:
        load(
            reading(NOON),
            reading(NOON),
            reading(LATER),
            reading(NOON, site=None),
            reading(None),
        )
    assert not mock_partitions_of.called
    assert collect_sorted_values(rollup.read(), "site_name", "polls") == [
        (None, 1),
        ("Home", 1),
        ("Home", 2),
    ]


@pytest.mark.parametrize("table", ["inverter_days", "polls"])
def test_interrupted_initial_load_resumes_without_duplicates(rollup, load, table):
    with failing_publish(table):
        load(reading(NOON))
    load(reading(NOON))
    assert collect_sorted_values(rollup.read(), "polls") == [1]
    load(reading(LATER))
    assert collect_sorted_values(rollup.read(), "polls") == [2]


@pytest.mark.parametrize(("days", "shuffled"), [(2, False), (20, True)])
def test_merged_polls_are_reshuffled_only_when_spanning_many_dates(
    rollup, load, days, shuffled
):
    load(reading(NOON))
    rows = [reading(f"2025-03-{day:02} 11:00") for day in range(1, days + 1)] * 2
    with mock.patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as mock_append:
        load(*rows)
        load(*rows)
    assert [
        call.kwargs.get("shuffle", True) for call in mock_append.call_args_list
    ] == [shuffled]
    assert sum(collect_sorted_values(rollup.read(), "polls")) == days + 1
