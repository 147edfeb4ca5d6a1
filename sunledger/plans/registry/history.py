"""Build the version history of the site registry from its change log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.latest import get_max_row_per_key
from sunledger.operators.sequence import with_row_number, find_runs
from sunledger.plans.registry.changes import (
    all_field_indices,
    apply_edits,
    collect_edits,
    get_field_edits,
    get_initial_site_states,
)
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.schemas import SITE_KEY

# Sentinel timestamp (noon on 0001-01-01) used to sort states that predate the change log.
_MIN_EPOCH_S = -62_135_553_600
_CHANGE_TIMES_PER_SLICE = 32


def build_site_periods(
    sites: DataFrame,
    changes: DataFrame,
    state_cols: Sequence[Column],
    takes_effect: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return each site's maximal intervals [`valid_from`, `valid_to`) in which `state_cols` are unchanged.

    A null bound means unbounded. Changes with the same effective time are applied together.

    Args:
        state_cols: Named expressions over the registry's columns.
        takes_effect: Maps the name of a change timestamp column to the effective time. Defaults to the timestamp itself.
    """
    min_timestamp = F.timestamp_seconds(F.lit(_MIN_EPOCH_S))
    initial_states = checkpoint_to_shared_folder(
        get_initial_site_states(sites, changes)
    )
    edits = get_field_edits(initial_states, changes).withColumn(
        "time", takes_effect("edit.changed_at")
    )
    edits = (
        get_max_row_per_key(edits, ["site_name", "time", "field"], ["edit"])
        .groupBy("site_name", "time")
        .agg(collect_edits())
    )
    creation_times = initial_states.select(
        "site_name",
        F.coalesce(takes_effect("added_by.changed_at"), min_timestamp).alias("time"),
    )
    change_events = checkpoint_to_shared_folder(
        creation_times.join(edits, ["site_name", "time"], "full")
    )
    snapshots = _build_site_snapshots(initial_states, change_events).select(
        "site_name", "time", *state_cols
    )
    state_names = snapshots.columns[2:]
    return find_runs(
        snapshots, SITE_KEY, state_names, size=change_events.count()
    ).select(
        "site_name",
        F.nullif("started_at", min_timestamp).alias("valid_from"),
        F.col("followed_at").alias("valid_to"),
        *state_names,
    )


def build_registry_history(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with numbered versions of each site's enabled flag, coordinates and serials."""
    state_cols = [
        *map(F.col, ("enabled", "latitude", "longitude")),
        F.col("inverters.inverter_sn").alias("serials"),
    ]
    periods = checkpoint_to_shared_folder(
        build_site_periods(sites, changes, state_cols)
    )
    timestamped = periods.withColumn(
        "time", F.coalesce("valid_from", F.timestamp_seconds(F.lit(_MIN_EPOCH_S)))
    )
    return with_row_number(timestamped, SITE_KEY, "version").select(
        "site_name", F.col("version").cast("int"), *periods.columns[1:]
    )


def _build_site_snapshots(
    initial_states: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Return a snapshot of each site at each of its `change_events`, which hold the `edits` effective at that time.

    Events are split into fixed-size slices. Each slice starts from the state after all earlier slices, and each
    event accumulates only the edits within its own slice. This keeps the cost proportional to the output size.
    """
    slice_key = ["site_name", "slice"]
    sliced = with_row_number(change_events, SITE_KEY, "number").withColumn(
        "slice", F.expr(f"(number - 1) div {_CHANGE_TIMES_PER_SLICE}")
    )
    sliced = checkpoint_to_shared_folder(sliced.drop("number"))
    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Edits are much smaller than the snapshots they produce, so set the partition count to stop AQE from coalescing them.
    shuffle_partitions = int(
        sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = sliced.repartition(
        min(
            shuffle_partitions, 4 * sliced.sparkSession.sparkContext.defaultParallelism
        ),
        *slice_key,
    )
    edits_newest_first = repartitioned.withColumn(
        "edits", F.reverse(F.flatten(F.collect_list("edits").over(running_window)))
    )
    slices = initial_states.join(sliced.select(*slice_key).distinct(), "site_name")
    slice_start_states = apply_edits(
        slices.join(_carry_forward_edits(slices, sliced), slice_key, "left"),
        complete=True,
    )
    return apply_edits(edits_newest_first.join(slice_start_states, slice_key))


def _carry_forward_edits(slices: DataFrame, change_events: DataFrame) -> DataFrame:
    """For each slice after a site's first, return a complete array of the latest edit per field from earlier slices."""
    field_key = ["site_name", "slice", "field"]
    previous_slice_edits = change_events.select(
        "site_name", (F.col("slice") + 1).alias("slice"), F.inline("edits")
    )
    field_window = Window.partitionBy("site_name", "field").orderBy("slice")
    return (
        slices.filter("slice > 0")
        .select("site_name", "slice", F.explode(all_field_indices()).alias("field"))
        .join(
            get_max_row_per_key(previous_slice_edits, field_key, ["edit"]),
            field_key,
            "left",
        )
        .withColumn("edit", F.last("edit", ignorenulls=True).over(field_window))
        .groupBy("site_name", "slice")
        .agg(collect_edits())
        .withColumn("edits", F.sort_array("edits"))
    )
