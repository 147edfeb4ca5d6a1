"""Compare the tiled spatial operators with all-pairs brute force, using tiles small enough to split every dense cell."""

import math
import statistics
from datetime import date, timedelta
from random import Random

import pytest

from sunledger.operators import proximity
from sunledger.operators.components import find_connected_components
from sunledger.operators.proximity import (
    cluster_events,
    cluster_locations,
    with_neighbour_median,
)
from tests.support import make_df, collect_rows, utc, collect_sorted_values

LOCATION_SCHEMA = "id int, latitude decimal(9,6), longitude decimal(9,6)"


@pytest.fixture(scope="module")
def places():
    """Return locations covering a dense cluster, a long chain, repeated (0, 0) placeholders, the antimeridian and a pole."""
    rng = Random(1)
    coordinates = [
        *((rng.uniform(-26.03, -26), rng.uniform(28, 28.05)) for _ in range(60)),
        *((10 + 0.0175 * step, 20) for step in range(40)),
        *[(0, 0)] * 60,
        *(
            (rng.uniform(0, 0.02), rng.choice([-1, 1]) * rng.uniform(179.98, 180))
            for _ in range(10)
        ),
        *((rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(10)),
        (45, 45),
    ]
    return [
        {"id": n, "latitude": round(lat, 6), "longitude": round(lon, 6)}
        for n, (lat, lon) in enumerate(coordinates)
    ]


def is_near(one, other):
    lat1, lon1, lat2, lon2 = (
        math.radians(row[name])
        for row in (one, other)
        for name in ("latitude", "longitude")
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1))) <= 2


def connected_components(rows, is_linked):
    groups = []
    for row in rows:
        linked_groups = [
            group for group in groups if any(is_linked(row, member) for member in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            sum(linked_groups, [row])
        ]
    return {frozenset(row["id"] for row in group) for group in groups}


def get_cluster_members(rows):
    return connected_components(
        rows, lambda one, other: one["cluster"] == other["cluster"]
    )


def test_location_clusters_and_link_counts_match_brute_force(spark, places):
    result = collect_rows(
        cluster_locations(make_df(spark, places, LOCATION_SCHEMA), 2.0, tile_points=8)
    )
    assert get_cluster_members(result) == connected_components(places, is_near)
    expected = {
        row["id"]: sum(is_near(row, other) for other in places) - 1 for row in places
    }
    assert {row["id"]: row["links"] for row in result} == expected


def test_tiles_fully_within_radius_skip_pairwise_comparison(spark, monkeypatch):
    rng = Random(5)
    captured_dfs = []
    original_in_blocks = proximity._in_blocks
    dense_locations = [
        {"id": n, "latitude": round(rng.uniform(-26, -25.995), 6), "longitude": 28}
        for n in range(200)
    ]
    monkeypatch.setattr(
        proximity,
        "_in_blocks",
        lambda df, *args: captured_dfs.append(df) or original_in_blocks(df, *args),
    )
    result = collect_rows(
        cluster_locations(
            make_df(spark, dense_locations, LOCATION_SCHEMA), 2.0, tile_points=8
        )
    )
    assert {row["links"] for row in result} == {199} and len(
        get_cluster_members(result)
    ) == 1
    assert [df.count() for df in captured_dfs] == [0]


def test_events_are_linked_only_when_intervals_overlap(spark, places):
    rng, far_future = Random(2), utc("2999-01-01")
    events = []
    for place in places:
        start = utc("2025-01-01") + timedelta(days=5 * rng.randrange(30))
        end = (
            None
            if rng.random() < 0.02
            else start + timedelta(days=rng.choice([5, 5, 5, 10, 35]))
        )
        events.append({**place, "start": start, "end": end})

    def is_linked(one, other):
        return (
            is_near(one, other)
            and one["start"] < (other["end"] or far_future)
            and other["start"] < (one["end"] or far_future)
        )

    events_df = make_df(
        spark, events, f"{LOCATION_SCHEMA}, start timestamp, end timestamp"
    )
    assert get_cluster_members(
        collect_rows(cluster_events(events_df, "start", "end", 2.0, tile_points=8))
    ) == connected_components(events, is_linked)


def test_neighbour_median_excludes_own_value(spark, places):
    rng = Random(3)
    daily_rows = [
        {**place, "day": date(2025, 3, day), "value": float(rng.randrange(12))}
        for place in places
        for day in (1, 2, 3)
        if rng.random() < 0.7
    ]
    expected = []
    for row in daily_rows:
        same_day_rows = [
            other
            for other in daily_rows
            if other is not row and other["day"] == row["day"]
        ]
        neighbour_values = [
            other["value"] for other in same_day_rows if is_near(row, other)
        ]
        expected.append(
            (
                row["id"],
                row["day"],
                len(neighbour_values),
                statistics.median(neighbour_values) if neighbour_values else None,
            )
        )
    result = with_neighbour_median(
        make_df(spark, daily_rows, f"{LOCATION_SCHEMA}, day date, value double"),
        "value",
        "day",
        2.0,
        8,
    )
    assert (
        collect_sorted_values(result, "id", "day", "neighbours", "neighbour_median")
        == expected
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots_df = find_connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges * 2], "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert collect_sorted_values(roots_df, "node", "root") == expected
