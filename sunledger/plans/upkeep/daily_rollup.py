"""An incrementally refreshed rollup table with one row per inverter and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.operators.latest import latest_non_null
from sunledger.plans.rollups import INVERTER_DAY_KEY, with_local_day
from sunledger.session import cached
from sunledger.sources.schemas import INVERTER_KEY
from sunledger.sources.table import Table

_POLL_KEY = [*INVERTER_DAY_KEY, "time"]
_VALUE_COLUMNS = ["pv_kwh", "grid_kwh", "max_load_w"]

# Up to this many date partitions, each task writes few enough files to skip repartitioning polls by date.
_MAX_UNSHUFFLED_DAYS = 7


class DailyRollup:
    """Poll count, time range, energy and peak load per inverter and local day.

    Batches may overlap, and distinct poll counts are not additive. A narrow state table of processed polls
    is therefore stored alongside the rollup, and inverter days with new or updated polls are recomputed
    from it. Replaying a batch writes nothing, and an interrupted refresh can be resumed.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str) -> None:
        self._zone = zone
        self._polls = Table(spark, f"{folder}/polls", "local_day")
        self.table = Table(
            spark, f"{folder}/inverter_days", "local_day", sort_by=INVERTER_KEY
        )

    def refresh(self, readings: DataFrame) -> None:
        """Merge a batch of readings, of any dates and in any order. Only affected partitions are rewritten."""
        incoming_polls = with_local_day(readings, self._zone).select(
            *INVERTER_DAY_KEY,
            "time",
            measures.clean_pv_counter().alias("pv_kwh"),
            measures.clean_import_counter().alias("grid_kwh"),
            F.col("load_power").alias("max_load_w"),
        )
        if self._polls.ensure(incoming_polls.schema).version().folders:
            with cached(incoming_polls):
                days = self._polls.partitions_of(incoming_polls)
                self._store(
                    _merge_polls(incoming_polls, self._polls.read(days)),
                    shuffle=len(days) > _MAX_UNSHUFFLED_DAYS,
                )
        else:
            self._store(
                _aggregate_by_poll(incoming_polls).withColumn("is_news", F.lit(True))
            )

    def read(self) -> DataFrame:
        """Read the stored rollup."""
        return self.table.read()

    def _store(self, polls: DataFrame, shuffle: bool = True) -> None:
        with cached(polls):
            if self._upsert(_aggregate_changed_days(polls)):
                # Mark polls as processed only after the upsert, so a retry detects the same changes.
                self._polls.append(
                    polls.filter("is_news").drop("is_news"), shuffle=shuffle
                )

    def _upsert(self, inverter_days: DataFrame) -> bool:
        """Upsert inverter days and return whether any rows were written."""
        if not self.table.exists():
            # There are no partitions to replace, so the rows are evaluated only once and need no caching.
            self.table.upsert(inverter_days, INVERTER_DAY_KEY, partitions=[])
            return bool(self.table.version().folders)
        with cached(inverter_days):
            if days := self.table.partitions_of(inverter_days):
                self.table.upsert(inverter_days, INVERTER_DAY_KEY, days)
            else:
                self.table.ensure(inverter_days.schema)
        return bool(days)


def _aggregate_by_poll(polls: DataFrame, *extra_aggs: Column) -> DataFrame:
    return polls.groupBy(*_POLL_KEY).agg(
        *(F.max(name).alias(name) for name in _VALUE_COLUMNS), *extra_aggs
    )


def _merge_polls(incoming_polls: DataFrame, existing_polls: DataFrame) -> DataFrame:
    """Merge and deduplicate polls, setting `is_news` if a poll is new or the batch increases one of its values.

    A poll with a null in its key never matches a poll from another batch.
    """
    all_polls = incoming_polls.unionByName(
        existing_polls.dropna(subset=_POLL_KEY).withColumn("is_seen", F.lit(True)),
        allowMissingColumns=True,
    )
    value_increased_sql = " OR ".join(
        f"NOT max({name}) <=> max(if(is_seen, {name}, NULL))" for name in _VALUE_COLUMNS
    )
    return _aggregate_by_poll(
        all_polls,
        F.expr(f"max(is_seen) IS NULL OR {value_increased_sql}").alias("is_news"),
    )


def _aggregate_changed_days(polls: DataFrame) -> DataFrame:
    """Aggregate deduplicated `polls` per inverter and day, keeping only days with new or updated polls."""
    return (
        polls.groupBy(*INVERTER_DAY_KEY)
        .agg(
            F.count("*").alias("polls"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            latest_non_null(F.col("pv_kwh")).alias("pv_kwh"),
            F.max("grid_kwh").alias("grid_kwh"),
            F.max("max_load_w").alias("max_load_w"),
            F.bool_or("is_news").alias("has_news"),
        )
        .filter("has_news")
        .drop("has_news")
    )
