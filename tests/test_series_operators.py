"""Tests that the time-sliced operators match a single pass over each key, regardless of slice boundaries."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.operators.asof import asof_join
from sunledger.operators.rainflow import extract_closed_cycles, half_cycles
from sunledger.operators.ranking import with_global_row_number
from sunledger.operators.sequence import with_row_number, find_runs, with_previous
from sunledger.operators.spacing import throttle_events
from tests.brute_force import count_rainflow_half_cycles
from tests.support import assert_same_rows, make_df, utc, collect_sorted_values

SCHEMA = "key string, time timestamp, value int"
SLICE_SIZES = [7, 100, 10**6]


def generate_series(seed: int, values=(0, 0, 0, 1, None)) -> dict[str, list[dict]]:
    """Generate time-ordered points around the Unix epoch for a hot key, a sparse key and a single-point key."""
    rng, start = Random(seed), utc("1969-12-31 23:50")
    return {
        key: [
            {
                "key": key,
                "time": start + timedelta(seconds=second),
                "value": rng.choice(values),
            }
            for second in sorted(rng.sample(range(1500), size))
        ]
        for key, size in {"hot": 500, "sparse": 25, "": 1}.items()
    }


def make_series_df(spark, series, copies=1):
    rows = [point for points in series.values() for point in points] * copies
    Random(0).shuffle(rows)
    return make_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("slice_s", SLICE_SIZES)
def test_with_previous_and_with_row_number(spark, slice_s):
    series = generate_series(1)
    expected = [
        {
            **point,
            "n": n,
            "previous": prev_point
            and {"time": prev_point["time"], "value": prev_point["value"]},
        }
        for points in series.values()
        for n, (prev_point, point) in enumerate(pairwise([None, *points]), 1)
    ]
    numbered_df = with_row_number(
        make_series_df(spark, series), ["key"], "n", slice_s=slice_s
    )
    assert_same_rows(with_previous(numbered_df, ["key"], ["value"], slice_s), expected)


@pytest.mark.parametrize("slice_s", SLICE_SIZES)
@pytest.mark.parametrize("max_gap_s", [None, 6])
def test_find_runs(spark, slice_s, max_gap_s):
    series, expected = generate_series(2), []
    for key, points in series.items():
        for prev_point, point, next_point in zip(
            [None, *points], points, [*points[1:], None]
        ):
            exceeds_gap = (
                prev_point
                and max_gap_s
                and point["time"] - prev_point["time"] > timedelta(seconds=max_gap_s)
            )
            if not prev_point or exceeds_gap or prev_point["value"] != point["value"]:
                expected.append(
                    {
                        "key": key,
                        "value": point["value"],
                        "started_at": point["time"],
                        "points": 0,
                    }
                )
            expected[-1] |= {
                "ended_at": point["time"],
                "followed_at": next_point and next_point["time"],
            }
            expected[-1]["points"] += 1
    assert_same_rows(
        find_runs(
            make_series_df(spark, series),
            ["key"],
            ["value"],
            max_gap_s=max_gap_s,
            slice_s=slice_s,
        ),
        expected,
    )


@pytest.mark.parametrize("slice_s", SLICE_SIZES)
@pytest.mark.parametrize("gap_s", [5, 30])
def test_throttle_events(spark, slice_s, gap_s):
    series = generate_series(3)
    accepted_times = defaultdict(list)
    for key, points in series.items():
        for point in points:
            if not accepted_times[key] or point["time"] >= accepted_times[key][
                -1
            ] + timedelta(seconds=gap_s):
                accepted_times[key].append(point["time"])
    expected = [
        {"key": key, "time": time}
        for key, times in accepted_times.items()
        for time in times
    ]
    assert_same_rows(
        throttle_events(
            make_series_df(spark, series, copies=2), ["key"], gap_s, slice_s
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("slice_s", "rows_per_task"), [(7, 10**6), (100, 4), (10**6, 50)]
)
def test_asof_join(spark, monkeypatch, slice_s, rows_per_task):
    monkeypatch.setattr("sunledger.operators.asof._MAX_BROADCAST_SLICES", 2)
    left_series = generate_series(4)
    right_series = generate_series(5)
    del right_series[""]
    right_series["hot"] += [{**point, "value": 1} for point in right_series["hot"][::5]]

    def find_asof_match(row):
        candidates = right_series.get(row["key"], [])
        earlier = [
            (point["time"], point["value"])
            for point in candidates
            if point["time"] <= row["time"]
        ]
        latest = max(
            earlier,
            key=lambda pair: (pair[0], -1 if pair[1] is None else pair[1]),
            default=None,
        )
        return latest and dict(zip(("time", "value"), latest))

    joined_df = asof_join(
        make_series_df(spark, left_series, copies=3),
        make_series_df(spark, right_series),
        ["key"],
        ["value"],
        "seen",
        slice_s,
        rows_per_task,
    )
    assert_same_rows(
        joined_df,
        [
            {**row, "seen": find_asof_match(row)}
            for points in left_series.values()
            for row in points
        ]
        * 3,
    )


@given(st.lists(st.integers(0, 6), max_size=40))
def test_extract_closed_cycles_follows_four_point_rule(levels):
    closed_depths, residue = extract_closed_cycles(np.array(levels, dtype=int))
    half_cycles = Counter(
        closed_depths * 2 + [abs(start - end) for start, end in pairwise(residue)]
    )
    assert half_cycles == count_rainflow_half_cycles(levels)


@pytest.mark.parametrize("slice_s", SLICE_SIZES)
def test_count_half_cycles(spark, slice_s):
    series = generate_series(6, values=range(8))
    expected = [
        {"key": key, "depth": depth, "half_cycles": half_cycles}
        for key, points in series.items()
        for depth, half_cycles in count_rainflow_half_cycles(
            [point["value"] for point in points]
        ).items()
    ]
    assert_same_rows(
        half_cycles(make_series_df(spark, series), ["key"], F.col("value"), slice_s),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        spark.range(1000).selectExpr("id * 7 % 1000 AS value"), ["value"], "position"
    )
    assert collect_sorted_values(numbered_df, "value", "position") == [
        (value, value + 1) for value in range(1000)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_find_runs_merges_duplicate_and_conflicting_rows_into_one_point(spark):
    times = [utc("2025-03-01 23:58") + timedelta(minutes=n) for n in range(5)]
    value_groups = [[7, 7], [3, 7], [7, None], [7, 9], [9]]
    rows = [
        {"key": "a", "time": time, "value": value}
        for time, group in zip(times, value_groups)
        for value in group
    ]
    runs_df = find_runs(
        make_df(spark, rows, SCHEMA),
        ["key"],
        ["value"],
        greatest_in=["value"],
        size=1_000_000,
    )
    assert collect_sorted_values(
        runs_df, "started_at", "ended_at", "value", "points"
    ) == [
        (times[0], times[2], 7, 3),
        (times[3], times[4], 9, 2),
    ]
