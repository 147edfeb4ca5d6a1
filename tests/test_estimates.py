"""Tests that compare sketch estimates and rainflow counts with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.plans.energy.queries import load_duration_curve
from sunledger.plans.health import polling, queries
from sunledger.sql_specs import load_sql_spec
from tests.brute_force import LOCAL_TZ, count_rainflow_half_cycles
from tests.support import assert_same_rows, read_rows, collect_rows


def assert_is_quantile(value, sorted_values, quantile, rank_error, tolerance=0.0):
    min_rank = bisect_left(sorted_values, value - tolerance) + 1
    max_rank = bisect_right(sorted_values, value + tolerance)
    rank_tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_latency_percentiles_are_within_rank_error(spark, fleet):
    groups = defaultdict(list)
    for row in read_rows(fleet, "solar_readings"):
        if row["poll_duration_ms"] is not None:
            for day in (str(row["time"].astimezone(LOCAL_TZ).date()), "ALL"):
                groups[row["source_type"], day].append(row["poll_duration_ms"])
    for row in collect_rows(queries.poll_latency_percentiles(spark, fleet)):
        durations = sorted(groups.pop((row["source_type"], row["day"])))
        assert (row["polls"], row["max_ms"]) == (len(durations), durations[-1])
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_ms"], durations, percentile / 100, 0.002
            )
    assert not groups


def test_load_duration_curve_is_within_rank_error(spark, fleet, fleet_db):
    from_clause = f"FROM ({load_sql_spec('site_minutes')}) WHERE load_w IS NOT NULL"
    loads_by_site = dict(
        fleet_db.sql(
            f"SELECT site_name, list(load_w ORDER BY load_w) {from_clause} GROUP BY 1"
        ).fetchall()
    )
    curve = collect_rows(load_duration_curve(spark, fleet))
    assert len(curve) == 9 * len(loads_by_site)
    for row in curve:
        assert row["minutes"] == len(loads_by_site[row["site_name"]])
        assert_is_quantile(
            row["load_w"],
            loads_by_site[row["site_name"]],
            1 - row["exceeded_pct"] / 100,
            0.005,
            0.01,
        )


def test_active_inverter_counts_are_exact_at_low_cardinality(spark, fleet):
    serials_by_day = defaultdict(list)
    for row in read_rows(fleet, "solar_readings"):
        if row["poll_success"]:
            serials_by_day[row["time"].astimezone(LOCAL_TZ).date()].append(
                row["inverter_sn"]
            )

    def count_distinct(end_day, days):
        return len(
            {
                serial
                for day in serials_by_day
                if end_day - timedelta(days) < day <= end_day
                for serial in serials_by_day[day]
            }
        )

    window_days = {"day_inverters": 1, "week_inverters": 7, "total_inverters": 10_000}
    expected = [
        {
            "local_day": day,
            "readings": len(serials),
            **{name: count_distinct(day, days) for name, days in window_days.items()},
        }
        for day, serials in serials_by_day.items()
    ]
    assert_same_rows(queries.active_inverter_counts(spark, fleet), expected)


def test_active_inverter_counts_are_within_tolerance_at_high_cardinality(spark):
    # 30,000 serial numbers per day, of which 10,000 are new.
    readings_df = spark.range(10 * 30_000).selectExpr(
        "timestamp_seconds(id DIV 30000 * 86400) AS time",
        "string(id DIV 30000 * 10000 + id % 30000) AS inverter_sn",
        "true AS poll_success",
    )
    latest_row = max(
        collect_rows(polling.active_inverter_counts(readings_df, DEFAULT_ZONE)),
        key=lambda row: row["local_day"],
    )
    estimates = [
        latest_row["day_inverters"],
        latest_row["week_inverters"],
        latest_row["total_inverters"],
    ]
    assert estimates == pytest.approx([30_000, 90_000, 120_000], rel=0.03)


def test_battery_cycles_match_brute_force(spark, fleet):
    series_by_inverter = defaultdict(dict)
    for row in read_rows(fleet, "solar_readings"):
        if (soc := row["battery_soc"]) is not None:
            soc_by_time = series_by_inverter[row["site_name"], row["inverter_name"]]
            soc_by_time[row["time"]] = max(soc, soc_by_time.get(row["time"], soc))
    cycles, full_cycles = Counter(), Counter()
    for inverter, soc_by_time in series_by_inverter.items():
        for depth, half_cycles in count_rainflow_half_cycles(
            [soc_by_time[time] for time in sorted(soc_by_time)]
        ).items():
            group_key = *inverter, math.ceil(depth / 10) * 10
            cycles[group_key] += Decimal(half_cycles) / 2
            full_cycles[group_key] += half_cycles * depth / 200
    columns = ["site_name", "inverter_name", "depth_band", "cycles", "full_cycles"]
    expected = [
        dict(zip(columns, (*group_key, cycles[group_key], full_cycles[group_key])))
        for group_key in cycles
    ]
    assert_same_rows(queries.battery_cycle_depths(spark, fleet), expected)
