"""Monthly energy totals per site, updated incrementally from the readings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.functions import measures
from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.functions.rounding import coalesce_zero
from sunledger.plans.rollups import (
    INVERTER_DAY_KEY,
    aggregate_site_days,
    with_local_day,
)
from sunledger.sources.schemas import INVERTER_KEY
from sunledger.sources.table import Batch, Table
from sunledger.streaming.runner import for_each_batch


class EnergyTotals:
    """Maintains solar yield and grid import totals per site and month.

    An intermediate table holds the latest PV counter and maximum import counter per inverter and day. Batches
    are merged into it using only `max`, so duplicate and late rows are safe. Only the day and month partitions
    affected by a batch are rewritten.
    """

    COLUMNS = ["time", *INVERTER_KEY, "daily_pv_energy", "daily_grid_import"]
    SCHEMA = "site_name string, month_start date, days int, pv_kwh decimal(19,2), grid_kwh decimal(19,2)"

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
    ) -> None:
        self._folder, self._zone = folder, zone
        self._counters = Table(spark, f"{folder}/inverter_days", "local_day")
        self._totals = Table(spark, f"{folder}/site_months", "month_start").ensure(
            StructType.fromDDL(self.SCHEMA)
        )

    def start(self, readings: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of readings."""
        counters = with_local_day(readings, self._zone).select(
            *INVERTER_DAY_KEY,
            F.when(
                measures.has_pv_counter(), F.struct("time", "daily_pv_energy")
            ).alias("newest_pv"),
            measures.clean_import_counter().alias("grid_kwh"),
        )
        return for_each_batch(
            counters, self._update, self._folder, every_s, cache=False
        )

    def read(self) -> DataFrame:
        """Return one row per site and month that has readings."""
        return self._totals.read()

    def _update(self, counters: DataFrame, batch: Batch) -> None:
        affected_days = self._counters.ensure(counters.schema).partitions_of(counters)
        merged = (
            counters.unionByName(self._counters.read(affected_days))
            .groupBy(*INVERTER_DAY_KEY)
            .agg(
                F.max("newest_pv").alias("newest_pv"),
                F.max("grid_kwh").alias("grid_kwh"),
            )
        )
        self._counters.replace(merged, affected_days, batch)

        affected_months = sorted({day.replace(day=1) for day in affected_days})
        month_start = F.trunc("local_day", "month")
        inverter_days = self._counters.read().filter(month_start.isin(affected_months))
        totals = (
            aggregate_site_days(
                inverter_days.withColumn("pv_kwh", F.col("newest_pv.daily_pv_energy"))
            )
            .groupBy("site_name", month_start.alias("month_start"))
            .agg(
                F.count("*").cast("int").alias("days"),
                *(
                    coalesce_zero(F.sum(name)).cast("decimal(19,2)").alias(name)
                    for name in ("pv_kwh", "grid_kwh")
                ),
            )
        )
        self._totals.replace(totals, affected_months, batch)
