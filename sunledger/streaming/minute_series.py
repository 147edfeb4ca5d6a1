"""One-minute time series per site, updated incrementally from the readings stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.functions.clock import DEFAULT_ZONE, MINUTE, period_start
from sunledger.functions.measures import pv_power
from sunledger.operators.periods import daily_spans
from sunledger.plans.rollups import (
    aggregate_inverter_sums,
    site_aggs,
    sum_and_count_aggs,
)
from sunledger.sources.schemas import INVERTER_KEY
from sunledger.sources.table import Batch, DatedTable
from sunledger.streaming.revisions import RevisedSeries
from sunledger.streaming.runner import for_each_batch

_SUMMED_METRICS = ["pv_w", "load_w", "batt_w", "grid_w"]
_AVERAGED_METRICS = ["soc", "grid_v"]
_SOURCE_COLUMNS = {
    "load_w": "load_power",
    "batt_w": "battery_power",
    "grid_w": "grid_power",
    "soc": "battery_soc",
    "grid_v": "grid_voltage",
}


class MinuteSeries:
    """Maintains power, state of charge and voltage per site and minute, including arbitrarily late rows.

    A streaming aggregation would need unbounded state to support that. Instead, each batch's samples are
    appended to a narrow table, and the affected minutes are recomputed from it.
    """

    COLUMNS = [
        "time",
        *INVERTER_KEY,
        "pv1_power",
        "pv2_power",
        *_SOURCE_COLUMNS.values(),
    ]
    SCHEMA = "site_name string, time timestamp, inverters long, " + ", ".join(
        f"{n} double" for n in _SUMMED_METRICS + _AVERAGED_METRICS
    )

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
    ) -> None:
        self._folder = folder
        self._samples = DatedTable(spark, f"{folder}/samples", zone, ["time"])
        self.series = RevisedSeries(spark, f"{folder}/site_minutes", self.SCHEMA, zone)

    def start(self, readings: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of readings."""
        return for_each_batch(
            readings.select(*self.COLUMNS),
            self._update,
            self._folder,
            every_s,
            cache=False,
        )

    def read(self) -> DataFrame:
        """Return one row per site and minute that has readings."""
        return self.series.read()

    def _update(self, readings: DataFrame, batch: Batch) -> None:
        self._samples.append(readings, batch)
        self._samples.merge_small()
        affected_minutes = readings.select(
            "site_name", period_start(MINUTE).alias("minute")
        )
        affected_samples = (
            self._samples.around(daily_spans(readings), margin=timedelta(minutes=1))
            .withColumn("minute", period_start(MINUTE))
            .join(affected_minutes.distinct(), affected_minutes.columns, "left_semi")
        )
        self.series.revise(
            aggregate_inverter_sums(affected_samples, _metric_columns())
            .groupBy("site_name", "time")
            .agg(*_site_minute_aggs()),
            batch,
        )


class ClosedMinutes:
    """Writes an append-only version of the minute series, for consumers that cannot handle updates.

    Each minute is written once, when the latest event time is `lateness` past the end of its window. Only open
    windows are kept in state, so rows that arrive after that are dropped. Use `MinuteSeries` to include them.
    """

    COLUMNS = MinuteSeries.COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = DEFAULT_ZONE,
        lateness: str = "10 minutes",
    ) -> None:
        self._folder, self._lateness = folder, lateness
        self._schema = StructType.fromDDL(MinuteSeries.SCHEMA)
        self._minutes = DatedTable(
            spark, f"{folder}/site_minutes", zone, ["site_name", "time"]
        ).ensure(self._schema)

    def start(self, readings: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of readings."""
        closed_minutes = (
            readings.withWatermark("time", self._lateness)
            .groupBy(*INVERTER_KEY, F.window("time", "1 minute"))
            .agg(*sum_and_count_aggs(_metric_columns()))
            .groupBy("site_name", "window")
            .agg(*_site_minute_aggs())
            .withColumn("time", F.col("window.start"))
        )
        return for_each_batch(
            closed_minutes.select(*self._schema.names),
            self._minutes.append,
            self._folder,
            every_s,
        )

    def read(self) -> DataFrame:
        """Return one row per site and closed minute that has readings."""
        return self._minutes.read().select(*self._schema.names)


def _metric_columns() -> dict[str, Column]:
    return {
        "pv_w": pv_power(),
        **{name: F.col(source) for name, source in _SOURCE_COLUMNS.items()},
    }


def _site_minute_aggs() -> list[Column]:
    return [
        F.count("*").alias("inverters"),
        *site_aggs(_SUMMED_METRICS, _AVERAGED_METRICS),
    ]
