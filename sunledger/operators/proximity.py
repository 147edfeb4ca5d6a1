"""Fixed-radius neighbour queries that avoid materialising all pairs of locations.

Locations are converted to 3D Cartesian points, so the poles and date line need no special handling, and bucketed
into a cubic grid. Each point is assigned to one home cell (`residents`) and replicated to the eight cells its radius
can overlap (`visitors`). A range sort splits both sides of each cell into spatial tiles, so a dense cell does not
skew one task. Tile pairs that are entirely in or out of range are resolved from their bounding boxes and counts.
Only the remaining pairs are cogrouped into blocks, which return about one row per point. Identical coordinates are
deduplicated, so sites that share a placeholder location are never compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import MICROS_PER_SECOND, MINUTE
from sunledger.operators import proximity_blocks as blocks
from sunledger.operators.components import find_connected_components
from sunledger.operators.ranking import with_global_row_number
from sunledger.session import checkpoint_to_shared_folder, shipped

EARTH_RADIUS_KM = 6371
POINTS_PER_TILE = 1_000

# Z-order curve resolution: steps per radius and bits per axis. The curve wraps only after several cells.
_CURVE_STEPS, _CURVE_BITS = 64, 9
_MAX_TIMESTAMP = 2**63 - 1
_AXES = ("x", "y", "z")
_LOCATION_COLUMNS = ["latitude", "longitude"]
_LOCATION_TIME_COLUMNS = [*_LOCATION_COLUMNS, "begins", "ends"]


def cluster_locations(
    rows: DataFrame, radius_km: float, tile_points: int = POINTS_PER_TILE
) -> DataFrame:
    """Add `links`, the number of other rows within the radius, and `cluster`, the connected component ID."""
    nodes_df = _build_nodes(rows, _LOCATION_COLUMNS)
    points = _to_cartesian(nodes_df)
    edges_df = _find_edges(
        _assign_home_cells(points, radius_km),
        _replicate_to_nearby_cells(points, radius_km),
        radius_km,
        tile_points,
    )
    link_counts_df = edges_df.groupBy("node").agg(
        (F.sum("weight_in_reach") - 1).alias("links")
    )
    return rows.join(
        _assign_clusters(nodes_df, edges_df)
        .join(link_counts_df, "node")
        .drop("node", "weight"),
        _LOCATION_COLUMNS,
    )


def cluster_events(
    rows: DataFrame,
    start: str,
    end: str,
    radius_km: float,
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Add `cluster`, the connected component ID, linking events that are within the radius and overlap in time.

    Each event covers the half-open interval [`start`, `end`). A null `end` means it is open-ended.
    """
    intervals_df = rows.withColumns(
        {
            "begins": F.unix_micros(start),
            "ends": F.coalesce(F.unix_micros(end), F.lit(_MAX_TIMESTAMP)),
        }
    )
    nodes_df = _build_nodes(intervals_df, _LOCATION_TIME_COLUMNS)
    points = _to_cartesian(nodes_df)

    # Cells are also bucketed by time. When two events overlap, one starts during the other, so each event
    # is assigned to the bucket of its start and replicated to every bucket it spans. The bucket width is the
    # mean event duration, which gives about two replicas per event and few candidates to compare it with.
    capped_end = F.least("ends", F.lit(nodes_df.select(F.max("begins")).first()[0]))
    bucket_micros = max(
        nodes_df.select(F.avg(capped_end - F.col("begins"))).first()[0] or 0,
        MINUTE * MICROS_PER_SECOND,
    )

    def explode_time_buckets(df: DataFrame, until: Column) -> DataFrame:
        buckets = F.sequence(
            F.floor(F.col("begins") / bucket_micros), F.floor(until / bucket_micros)
        )
        return (
            df.withColumn("era", F.explode(buckets))
            .withColumn("cell", F.concat_ws("@", "cell", "era"))
            .drop("era")
        )

    residents = explode_time_buckets(
        _assign_home_cells(points, radius_km), F.col("begins")
    )
    visitors = explode_time_buckets(
        _replicate_to_nearby_cells(points, radius_km), capped_end
    )
    edges_df = _find_edges(residents, visitors, radius_km, tile_points)
    return intervals_df.join(
        _assign_clusters(nodes_df, edges_df), _LOCATION_TIME_COLUMNS
    ).select(*rows.columns, "cluster")


def with_neighbour_median(
    rows: DataFrame,
    value: str,
    day: str,
    radius_km: float,
    tile_points: int = POINTS_PER_TILE,
) -> DataFrame:
    """Add `neighbours`, the number of other rows on the same `day` within the radius, and
    `neighbour_median`, the exact median of their `value` (null if there are none).

    Rows at one location have the same values in range, so the middle three are computed once per location
    and day. Each row then derives its leave-one-out median from those three.
    """
    intervals_df = rows.withColumn("begins", F.unix_date(day)).withColumn(
        "ends", F.col("begins") + 1
    )
    nodes_df = _build_nodes(intervals_df, _LOCATION_TIME_COLUMNS)
    values = intervals_df.select(*_LOCATION_TIME_COLUMNS, F.col(value).alias("value"))
    middle_values_df = _find_middle_values(
        _to_cartesian(nodes_df), _to_cartesian(values), radius_km, tile_points
    )

    def get_excluding_self(index: Column) -> Column:
        candidate = F.get("middle", index)
        return F.when(candidate < F.col(value), candidate).otherwise(
            F.get("middle", index + 1)
        )

    upper_index = (1 - F.col("neighbours") % 2).cast("int")
    median = F.when(
        F.col("neighbours") > 0,
        (get_excluding_self(F.lit(0)) + get_excluding_self(upper_index)) / 2,
    )
    node_stats_df = nodes_df.join(middle_values_df, "node")
    return intervals_df.join(node_stats_df, _LOCATION_TIME_COLUMNS).select(
        *rows.columns, "neighbours", median.alias("neighbour_median")
    )


def _find_middle_values(
    nodes_df: DataFrame, values: DataFrame, radius_km: float, tile_points: int
) -> DataFrame:
    """Return each node's count of in-range values minus one, and the sorted `middle` three of all those values.

    Each cell's visitors are sorted by value and split into tile-sized bands. The first pass counts a node's
    in-range values per band to locate the bands holding its middle ranks. The second pass fetches those values.
    """
    residents = _assign_tiles(
        _assign_home_cells(nodes_df, radius_km),
        ["cell", "begins"],
        "home_tile",
        radius_km,
        tile_points,
    )
    visitors = _replicate_to_nearby_cells(values, radius_km).join(
        residents, ["cell", "begins"], "left_semi"
    )
    banded_df = with_global_row_number(
        visitors, ["cell", "begins", "value", *_AXES], "position"
    ).withColumn("band", F.floor(F.col("position") / tile_points))
    resident_bands_df = residents.join(
        banded_df.select("cell", "begins", "band").distinct(), ["cell", "begins"]
    )

    def compare_with_bands(
        query_df: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        block = ["cell", "home_tile", "band"]
        candidates_df = banded_df.join(
            query_df.select(*block, "begins").distinct(), ["cell", "begins", "band"]
        )
        return _in_blocks(query_df, candidates_df, block, radius_km, compare, schema)

    node_window = Window.partitionBy("node")
    first_target_rank = F.floor(
        F.greatest(F.col("neighbours") - 1, F.lit(0)) / 2
    ) - F.col("below")
    target_ranks_df = (
        compare_with_bands(
            resident_bands_df,
            blocks.count_in_reach,
            "node long, band long, in_reach long",
        )
        .withColumn(
            "below",
            F.sum("in_reach").over(node_window.orderBy("band")) - F.col("in_reach"),
        )
        .withColumn("neighbours", F.sum("in_reach").over(node_window) - 1)
        .withColumn(
            "rank", F.explode(F.sequence(first_target_rank, first_target_rank + 2))
        )
        .filter("rank >= 0 AND rank < in_reach")
        .join(residents, "node")
    )
    return (
        compare_with_bands(
            checkpoint_to_shared_folder(target_ranks_df),
            blocks.value_at_rank,
            "node long, neighbours long, value double",
        )
        .groupBy("node", "neighbours")
        .agg(F.sort_array(F.collect_list("value")).alias("middle"))
    )


def _to_cartesian(rows: DataFrame) -> DataFrame:
    """Replace latitude and longitude with Earth-centred Cartesian coordinates in kilometres."""
    latitude, longitude = map(F.radians, _LOCATION_COLUMNS)
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return rows.withColumns(
        {
            "x": xy_radius * F.cos(longitude),
            "y": xy_radius * F.sin(longitude),
            "z": EARTH_RADIUS_KM * F.sin(latitude),
        }
    ).drop(*_LOCATION_COLUMNS)


def _assign_home_cells(points: DataFrame, radius_km: float) -> DataFrame:
    return points.withColumn(
        "cell",
        F.concat_ws(",", *(F.floor(F.col(axis) / (2 * radius_km)) for axis in _AXES)),
    )


def _replicate_to_nearby_cells(points: DataFrame, radius_km: float) -> DataFrame:
    replicated_df = points
    for axis in _AXES:
        lower_cell = F.floor((F.col(axis) - radius_km) / (2 * radius_km))
        replicated_df = replicated_df.withColumn(
            f"cell_{axis}", F.explode(F.array(lower_cell, lower_cell + 1))
        )
    return replicated_df.select(
        *points.columns,
        F.concat_ws(",", *(f"cell_{axis}" for axis in _AXES)).alias("cell"),
    )


def _build_nodes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows into nodes weighted by row count. Checkpointing keeps the generated IDs stable."""
    distinct_df = rows.groupBy(*keys).agg(F.count("*").alias("weight"))
    return checkpoint_to_shared_folder(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )


def _find_edges(
    residents: DataFrame, visitors: DataFrame, radius_km: float, tile_points: int
) -> DataFrame:
    """Return `node`-to-`leader` edges that preserve connectivity, with partial `weight_in_reach` sums per resident."""
    both_sides_df = residents.withColumn("side", F.lit("home")).unionByName(
        visitors.withColumn("side", F.lit("guest"))
    )
    points = _assign_tiles(
        both_sides_df, ["side", "cell"], "tile", radius_km, tile_points
    )
    tile_pairs_df = checkpoint_to_shared_folder(
        _find_candidate_tile_pairs(points, _chord_length(radius_km))
    )

    def get_tile_points(side: str, tiles_df: DataFrame) -> DataFrame:
        side_df = (
            points.filter(F.col("side") == side)
            .drop("side")
            .withColumnRenamed("tile", side)
        )
        return side_df.join(tiles_df, ["cell", side])

    block = ["cell", "home", "guest"]
    boundary_pairs_df = tile_pairs_df.filter("NOT wholly_near").select(block)
    in_range_pairs_df = tile_pairs_df.filter("wholly_near")
    schema = "node long, leader long, weight_in_reach long"
    home_df = get_tile_points("home", boundary_pairs_df)
    guest_df = get_tile_points("guest", boundary_pairs_df)
    edges_df = _in_blocks(
        home_df, guest_df, block, radius_km, blocks.local_clusters, schema
    )

    # For tile pairs entirely in range, link each point to its tile's leader (minimum node ID) and link the two leaders.
    edges_df = edges_df.union(
        in_range_pairs_df.select("home_leader", "guest_leader", F.lit(0))
    )
    for side, weight in (("home", F.sum("guest_weight")), ("guest", F.lit(0))):
        tiles_df = in_range_pairs_df.groupBy("cell", side).agg(
            F.min(f"{side}_leader").alias("leader"), weight.alias("reached")
        )
        edges_df = edges_df.union(
            get_tile_points(side, tiles_df).select("node", "leader", "reached")
        )
    return checkpoint_to_shared_folder(edges_df)


def _find_candidate_tile_pairs(points: DataFrame, chord: float) -> DataFrame:
    """Return each cell's `home` and `guest` tile pairs that may contain a link, flagging those entirely in range."""
    time_cols = [name for name in ("begins", "ends") if name in points.columns]
    low, high = (
        F.struct(*(agg_fn(name).alias(name) for name in (*_AXES, *time_cols)))
        for agg_fn in (F.min, F.max)
    )
    bbox = F.struct(
        low.alias("low"),
        high.alias("high"),
        F.min("node").alias("leader"),
        F.sum("weight").alias("weight"),
    )
    bboxes_df = points.groupBy("side", "cell", "tile").agg(bbox)
    home_df = bboxes_df.filter("side = 'home'").drop("side").toDF("cell", "home", "a")
    guest_df = (
        bboxes_df.filter("side = 'guest'").drop("side").toDF("cell", "guest", "b")
    )

    min_deltas = [
        F.expr(
            f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)"
        )
        for axis in _AXES
    ]
    max_deltas = [
        F.expr(f"greatest(a.high.{axis} - b.low.{axis}, b.high.{axis} - a.low.{axis})")
        for axis in _AXES
    ]
    maybe_in_range, all_in_range = (
        sum(delta * delta for delta in deltas) <= chord**2
        for deltas in (min_deltas, max_deltas)
    )
    if time_cols:
        maybe_in_range &= F.expr(
            "a.low.begins < b.high.ends AND b.low.begins < a.high.ends"
        )
        all_in_range &= F.expr(
            "a.high.begins < b.low.ends AND b.high.begins < a.low.ends"
        )
    summary_cols = map(
        F.expr,
        [
            "a.leader AS home_leader",
            "b.leader AS guest_leader",
            "b.weight AS guest_weight",
        ],
    )
    return (
        home_df.join(guest_df, "cell")
        .filter(maybe_in_range)
        .select(
            "cell", "home", "guest", *summary_cols, all_in_range.alias("wholly_near")
        )
    )


def _assign_clusters(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    roots_df = find_connected_components(edges_df.select("node", "leader"))
    return (
        nodes_df.join(roots_df, "node", "left")
        .withColumn("cluster", F.coalesce("root", "node"))
        .drop("root")
    )


def _assign_tiles(
    points: DataFrame, keys: list[str], name: str, radius_km: float, tile_points: int
) -> DataFrame:
    """Assign tile IDs after sorting by `keys` and then by Z-order, which keeps nearby points together."""
    quantized_axes = [f"floor({axis} / {radius_km / _CURVE_STEPS}D)" for axis in _AXES]
    bits = product(range(_CURVE_BITS), enumerate(quantized_axes))
    z_order = F.expr(
        " | ".join(
            f"shiftleft({coord} & {1 << bit}, {2 * bit + axis})"
            for bit, (axis, coord) in bits
        )
    )
    numbered_df = with_global_row_number(
        points.withColumn("curve", z_order), [*keys, "curve", *_AXES, "node"], name
    )
    return numbered_df.withColumn(name, F.expr(f"{name} div {tile_points}")).drop(
        "curve"
    )


def _chord_length(radius_km: float) -> float:
    """Convert a great-circle distance to the equivalent straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))


def _in_blocks(
    residents: DataFrame,
    visitors: DataFrame,
    block: list[str],
    radius_km: float,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup `residents` and `visitors` by the `block` columns and apply `compare` to each group."""

    def group_by_block(rows: DataFrame) -> GroupedData:
        aliased_cols = [F.col(name).alias(name) for name in rows.drop("cell").columns]
        return rows.select(
            F.concat_ws("/", *block).alias("block"), *aliased_cols
        ).groupBy("block")

    chord, compare = _chord_length(radius_km), shipped(compare)
    cogrouped = group_by_block(residents).cogroup(group_by_block(visitors))
    return cogrouped.applyInArrow(
        lambda left, right: compare(left, right, chord), schema
    )
