"""Build each cloud inverter's temperature time series from the daily histories in its polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.plans.ingest.cloud import DEVICE_KEYS
from sunledger.plans.ingest.cloud_payloads import (
    HISTORY_ENDPOINTS,
    extract_history_points,
)
from sunledger.session import cached
from sunledger.sources.table import DatedTable

_POINT_KEYS = [*DEVICE_KEYS, "time"]


class TemperatureHistory:
    """A persisted temperature time series that also covers hours with no polls.

    Histories overlap and can be corrected, so each value is stored with its source poll and the latest poll takes
    precedence. This makes merges idempotent and independent of load order.
    """

    def __init__(self, spark: SparkSession, path: str, zone: str) -> None:
        self._zone = zone
        self.table = DatedTable(spark, path, zone, _POINT_KEYS)

    def merge(self, polls: DataFrame) -> None:
        """Upsert the histories of landed cloud polls, rewriting only date partitions with new or changed points."""
        versioned_value = F.struct(F.col("polled_at"), "poll_id", "position", "value")
        latest_values = [
            F.max(F.when(F.col("endpoint") == name, versioned_value)).alias(name)
            for name in HISTORY_ENDPOINTS
        ]
        with cached(
            extract_history_points(polls, self._zone)
            .groupBy(*_POINT_KEYS)
            .agg(*latest_values)
        ) as updates:
            base_version = self.table.ensure(updates.schema).version()

            def read_existing(days: list) -> DataFrame:
                return self.table.read(days, base_version).select(*updates.columns)

            days = self.table.partitions_of(updates)
            merged = (
                updates.union(read_existing(days))
                .groupBy(*_POINT_KEYS)
                .agg(*(F.max(name).alias(name) for name in HISTORY_ENDPOINTS))
            )
            if base_version.folders_of(days):
                days = self.table.partitions_of(merged.subtract(read_existing(days)))
            if days:
                self.table.replace(
                    self.table.within(merged, days), days, based_on=base_version
                )

    def read(self) -> DataFrame:
        """Return `dc_temp` and `inverter_temp` per inverter and timestamp."""
        inverter_temp = F.coalesce("temp.value", "ac_temp.value").alias("inverter_temp")
        return self.table.read().select(
            *_POINT_KEYS, F.col("dc_temp.value").alias("dc_temp"), inverter_temp
        )
