"""Tests for incremental reads and state reuse across dashboard cycles. All readings are synthetic."""

import random
from datetime import timedelta
from unittest import mock

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.operators.reduction import IncrementalReduction
from sunledger.plans import rollups
from sunledger.plans.dashboard import weather
from sunledger.sources import schemas
from sunledger.sources.store import Store
from sunledger.sources.table import Table
from sunledger.streaming.collector import Collector, CollectorSettings
from sunledger.streaming.dashboard_cycle import DashboardCycles
from tests.support import (
    assert_same_rows,
    make_df,
    reading,
    get_scan_row_counts,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)


def test_reduced_readings_produce_same_aggregates_as_all_readings(spark):
    choice = random.Random(1).choice
    times = [
        None,
        *(utc("2025-03-01 22:30") + timedelta(hours=6 * step) for step in range(8)),
    ]
    values = [None, None, -1, 0, 1, 2, 3, 250, 9500]
    rows = [
        reading(choice(times), choice([None, *"ABCDEFGH"]), choice([None, "A", "B"]))
        | {name: choice(values) for name in rollups.USAGE_COUNTERS}
        for _ in range(600)
    ]
    readings_df = make_df(spark, rows + rows[:100], schemas.READINGS)
    reduced_df = rollups.deciding_readings(readings_df, DEFAULT_ZONE)
    for aggregate in (rollups.site_day_totals, rollups.site_day_usage):
        assert_same_rows(
            aggregate(reduced_df, DEFAULT_ZONE), aggregate(readings_df, DEFAULT_ZONE)
        )


def test_incremental_reduction_reads_new_files_and_recomputes_when_invalidated(
    spark, tmp_path
):
    def make_values_df(*values):
        return make_df(
            spark,
            [{"key": None, "value": value} for value in values],
            "key string, value int",
        )

    def get_max_and_rows_scanned(scope=None):
        result_df = running_max.of(table.read(), scope)
        return collect_sorted_values(result_df, "value"), sum(
            get_scan_row_counts(reduce_spy.call_args.args[0])
        )

    reduce_spy = mock.Mock(
        side_effect=lambda df: df.groupBy("key").max("value").toDF("key", "value")
    )
    table = Table(spark, str(tmp_path)).ensure(make_values_df().schema)
    running_max = IncrementalReduction(reduce_spy)
    assert get_max_and_rows_scanned() == ([], 0)
    table.append(make_values_df(*range(10)))
    assert get_max_and_rows_scanned() == ([9], 10)
    table.append(make_values_df(20, 20))
    assert get_max_and_rows_scanned() == ([20], 3)
    assert get_max_and_rows_scanned() == ([20], 1)
    assert get_max_and_rows_scanned("other") == ([20], 12)
    table.replace(make_values_df(1, 2))
    assert get_max_and_rows_scanned("other") == ([2], 2)


def test_cycles_handle_late_rows_and_month_rollover_without_rescanning_weather(
    spark, tmp_path
):
    def run_cycle(readings, temperatures):
        weather_rows = [
            {"site_name": "Home", "time": utc(f"2025-03-{day} 10:00"), "temp_c": day}
            for day in temperatures
        ]
        store.readings.append(make_df(spark, readings, schemas.READINGS))
        store.weather.append(make_df(spark, weather_rows, schemas.WEATHER))
        cycles.run()

    store = Store(spark, tmp_path / "store")
    registry_dir = write_tables(tmp_path / "registry", sites=[site()])
    cycles = DashboardCycles(
        spark,
        CollectorSettings(str(tmp_path), registry_dir, store.root),
        f"{tmp_path}/reports",
    )
    with (
        mock.patch.object(Collector, "run"),
        mock.patch.object(
            weather, "newest_observations", wraps=weather.newest_observations
        ) as observations_spy,
    ):
        run_cycle(
            [reading("2025-03-31 10:00", daily_pv_energy=5, daily_load_energy=8)],
            range(10, 20),
        )
        run_cycle(
            [
                reading("2025-03-31 09:00", daily_pv_energy=9),
                reading("2025-03-02 10:00", daily_pv_energy=2),
            ],
            [11],
        )
        run_cycle(
            [reading("2025-04-01 10:00", daily_pv_energy=3, daily_load_energy=4)], [25]
        )
    metrics = collect_sorted_values(
        cycles.read(), "cycle", "month_pv_kwh", "load_kwh", "temp_c"
    )
    assert metrics == [(1, 5, 8, 19), (2, 7, 8, 19), (3, 3, 4, 25)]
    assert get_scan_row_counts(observations_spy.call_args.args[0]) == [1, 1]
