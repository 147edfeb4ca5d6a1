"""Clean readings for analysis or compact them in place."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.operators.periods import STORED_DAY
from sunledger.operators.sizing import estimate_num_partitions
from sunledger.plans.rollups import with_local_day
from sunledger.plans.upkeep.backfill import VerificationError, reading_hash
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources import schemas
from sunledger.sources.store import Store


def clean_readings(readings: DataFrame) -> DataFrame:
    """Derive total solar power and grid import power, and set invalid values to null without dropping rows."""
    return readings.select(
        "time",
        *schemas.INVERTER_KEY,
        measures.pv_power().alias("pv_w"),
        measures.grid_import_power().alias("grid_draw_w"),
        measures.clean_electronics_temp("inverter_temp").alias("inverter_temp"),
        measures.clean_electronics_temp("dc_temp").alias("dc_temp"),
        measures.battery_temp().alias("battery_temp"),
        measures.clean_pv_counter().alias("daily_pv_energy"),
        measures.clean_load_counter().alias("daily_load_energy"),
        measures.clean_import_counter().alias("daily_grid_import"),
    )


def compact_readings(
    store: Store, days: Sequence[date] | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Compact readings into a few sorted files per local date, dropping exact duplicates; return counts per date.

    The new files are committed only after their row counts have been validated. Rows that the collector
    appends concurrently are preserved.

    Args:
        days: The date partitions to rewrite. Defaults to all.
        source: Rows that replace the stored ones, such as an unpartitioned table being migrated.
    """
    base_version = store.readings.version()
    readings = with_local_day(
        store.readings.read(days, base_version) if source is None else source,
        store.zone,
    )
    if days is not None:
        readings = readings.filter(F.col("local_day").isin(list(days)))
    readings = readings.drop(STORED_DAY).withColumn("_hash", reading_hash())
    num_partitions = estimate_num_partitions(store.spark, readings.count())
    # Hash collisions are rare, so the distinct hash count is a tight, independent lower bound on the output rows.
    min_row_count = F.count_distinct("_hash").alias("at_least")
    hashes = readings.select("local_day", "_hash").repartition(num_partitions, "_hash")
    expected_counts = checkpoint_to_shared_folder(
        hashes.groupBy("local_day").agg(F.count("*").alias("rows_in"), min_row_count)
    )

    def validate_row_counts(staged_df: DataFrame) -> None:
        actual_counts = staged_df.groupBy(F.col(STORED_DAY).alias("local_day")).count()
        mismatches = (
            expected_counts.join(actual_counts, "local_day", "full")
            .fillna(0)
            .filter("count NOT BETWEEN at_least AND rows_in")
        )
        if mismatch := mismatches.first():
            raise VerificationError(
                f"Compaction would lose or add readings on {mismatch.local_day}"
            )

    # A single range repartition both co-locates duplicates and determines the output file layout.
    partitioned = readings.repartitionByRange(
        num_partitions, "local_day", *schemas.INVERTER_KEY, "time", "_hash"
    )
    deduplicated = partitioned.distinct().drop("local_day", "_hash")
    store.readings.replace(
        deduplicated,
        days,
        based_on=base_version,
        check=validate_row_counts,
        shuffle=False,
    )
    return expected_counts.drop("at_least").join(
        _summarize_by_day(store.readings.read(days)), "local_day"
    )


def _summarize_by_day(stored_readings: DataFrame) -> DataFrame:
    return stored_readings.groupBy(F.col(STORED_DAY).alias("local_day")).agg(
        F.count("*").alias("rows_out"),
        F.count_distinct("site_name").alias("sites"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("load_power").alias("load_sum"),
    )
