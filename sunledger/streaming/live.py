"""Streaming jobs that maintain the current fleet state. State is bounded at one row per inverter."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.functions.clock import EPOCH
from sunledger.operators.latest import get_latest_row_per_key
from sunledger.operators.periods import ReportTime, get_time_range
from sunledger.plans.dashboard.live import FLOW_COLUMNS, live_flow
from sunledger.sources.schemas import INVERTER_KEY, READINGS
from sunledger.sources.table import Batch, Table
from sunledger.streaming.runner import for_each_batch


class InverterState:
    """Maintains a table of the latest reading per inverter. Late or duplicate rows never overwrite a newer one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = tuple(READINGS.names),
    ) -> None:
        self._folder = folder
        self._columns = columns
        self._newest = Table(spark, f"{folder}/inverters").ensure(
            StructType([READINGS[name] for name in columns])
        )

    def start(self, readings: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of readings."""
        return for_each_batch(
            self.updates(readings), self.upsert, self._folder, every_s, "update"
        )

    def updates(self, readings: DataFrame) -> DataFrame:
        """Return a streaming aggregation that emits the latest reading for each inverter present in a batch."""
        value_columns = [
            name for name in self._columns if name not in (*INVERTER_KEY, "time")
        ]
        return get_latest_row_per_key(readings, INVERTER_KEY, value_columns).selectExpr(
            *self._columns
        )

    def upsert(self, updates: DataFrame, batch: Batch) -> None:
        """Upsert one batch of `updates` by inverter key."""
        self._newest.upsert(updates, INVERTER_KEY, batch=batch)

    def read(self) -> DataFrame:
        """Return the latest reading for each inverter."""
        return self._newest.read()


class LiveFlow:
    """Publishes a snapshot of the live power flow for all enabled sites after every batch.

    The report time is the latest event time across all sites, so a site that stops reporting is still marked stale.

    Args:
        sites: Callable that returns the site registry. Called for every snapshot.
    """

    COLUMNS = ["time", *INVERTER_KEY, *FLOW_COLUMNS]

    def __init__(
        self, spark: SparkSession, folder: str, sites: Callable[[], DataFrame]
    ) -> None:
        self._folder = folder
        self._sites = sites
        self._inverters = InverterState(spark, folder, self.COLUMNS)
        self._snapshot = Table(spark, f"{folder}/live_flow")

    def start(self, readings: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of readings."""
        return for_each_batch(
            self._inverters.updates(readings),
            self._publish,
            self._folder,
            every_s,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot. Until the first reading arrives, every site is reported as having no data."""
        return self._snapshot.read() if self._snapshot.exists() else self._current()

    def _publish(self, updates: DataFrame, batch: Batch) -> None:
        self._inverters.upsert(updates, batch)
        self._snapshot.replace(self._current())

    def _current(self) -> DataFrame:
        latest_readings = self._inverters.read()
        time_range = get_time_range(latest_readings)
        return live_flow(
            latest_readings,
            self._sites(),
            ReportTime(time_range.last if time_range else EPOCH),
        )
