"""Streaming jobs that open and close alerts based on incoming readings.

Each job's table has two partitions. `closed` is append-only; `open` holds at most one row per site or inverter
and is overwritten by every micro-batch. Both are updated in one atomic commit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sunledger.functions.clock import whole_seconds_between
from sunledger.functions.grading import GREEN_SOC_THRESHOLD, RED_SOC_THRESHOLD, is_stale
from sunledger.operators.periods import get_time_range
from sunledger.operators.sequence import with_previous
from sunledger.plans.health.polling import get_contact_intervals
from sunledger.session import cached, shipped
from sunledger.sources.schemas import INVERTER_KEY, SITE_KEY
from sunledger.sources.table import Batch, Table
from sunledger.streaming.runner import for_each_batch

_OPEN_PARTITIONS = ["open"]


class StaleAlerts:
    """Opens an alert when a site has not reported for too long, and closes it when the site reports again.

    Every site has an open row with its last-seen time, which becomes an alert once it lags the fleet's latest
    event time by the staleness threshold. Late readings older than the last-seen time are ignored.
    """

    COLUMNS = ["time", "site_name"]
    SCHEMA = (
        "site_name string, last_seen timestamp, recovered_at timestamp, silent_s long"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._alerts = _ensure_alert_table(
            spark, folder, self.SCHEMA, closed_by="recovered_at"
        )

    def start(
        self, readings_df: DataFrame, every_s: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query on a stream of readings."""
        return for_each_batch(
            readings_df.select(*self.COLUMNS),
            self._update,
            self._folder,
            every_s,
            cache=False,
        )

    def read(self) -> DataFrame:
        """Return all alerts. Open alerts have a null `recovered_at`."""
        return self._alerts.read().where(is_stale(F.col("silent_s"))).drop("status")

    def _update(self, readings_df: DataFrame, batch: Batch) -> None:
        state_df = self._alerts.read(_OPEN_PARTITIONS).select("site_name", "last_seen")
        new_intervals_df = (
            get_contact_intervals(readings_df)
            .join(state_df, "site_name", "left")
            .where("last_seen IS NULL OR last_time > last_seen")
            .selectExpr(
                "site_name",
                "greatest(time, last_seen + INTERVAL 1 MICROSECOND) AS time",
                "last_time",
            )
        )
        with cached(
            new_intervals_df.union(
                state_df.select("site_name", "last_seen", "last_seen")
            )
        ) as intervals_df:
            max_event_time = get_time_range(
                intervals_df.selectExpr("last_time AS time")
            ).last
            gaps_df = with_previous(intervals_df, SITE_KEY, ["last_time"]).selectExpr(
                "site_name", "previous.last_time AS last_seen", "time AS recovered_at"
            )
            last_seen_df = intervals_df.groupBy("site_name").agg(
                F.max("last_time").alias("last_seen")
            )
            gap_seconds = whole_seconds_between(
                "last_seen", F.coalesce("recovered_at", F.lit(max_event_time))
            )
            alerts_df = gaps_df.where(is_stale(gap_seconds)).unionByName(
                last_seen_df, allowMissingColumns=True
            )
            self._alerts.replace(
                alerts_df.withColumn("silent_s", gap_seconds), _OPEN_PARTITIONS, batch
            )


class LowBatteryAlerts:
    """Opens an alert when state of charge (SOC) drops to the red threshold, and closes it above the green threshold.

    This hysteresis prevents alerts from flapping when a battery hovers around one threshold.
    Late readings older than the inverter's latest reading are ignored.
    """

    COLUMNS = ["time", *INVERTER_KEY, "battery_soc"]
    SCHEMA = (
        "site_name string, inverter_name string, opened_at timestamp, closed_at timestamp,"
        " lowest_soc decimal(5,1), points long"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._alerts = _ensure_alert_table(
            spark, folder, self.SCHEMA, closed_by="closed_at"
        )

    def start(
        self, readings_df: DataFrame, every_s: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query on a stream of readings."""
        updates_df = (
            readings_df.dropna(subset="battery_soc")
            .select(
                *INVERTER_KEY,
                F.unix_micros("time").alias("at"),
                F.col("battery_soc").cast("double").alias("soc"),
            )
            .groupBy(*INVERTER_KEY)
            .applyInPandasWithState(
                shipped(_update_battery_state),
                "site_name string, inverter_name string, opened long, closed long, lowest double, points long",
                stateStructType="at long, soc double, opened long, lowest double, points long",
                outputMode="update",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
            .select(
                *INVERTER_KEY,
                F.timestamp_micros("opened").alias("opened_at"),
                F.timestamp_micros("closed").alias("closed_at"),
                F.col("lowest").cast("decimal(5,1)").alias("lowest_soc"),
                "points",
            )
        )
        return for_each_batch(updates_df, self._update, self._folder, every_s, "update")

    def read(self) -> DataFrame:
        """Return all alerts. Open alerts have a null `closed_at`."""
        return self._alerts.read().drop("status")

    def _update(self, updates_df: DataFrame, batch: Batch) -> None:
        unchanged_df = (
            self._alerts.read(_OPEN_PARTITIONS)
            .drop("status")
            .join(updates_df, INVERTER_KEY, "left_anti")
        )
        self._alerts.replace(
            updates_df.where(F.col("points") > 0).unionByName(unchanged_df),
            _OPEN_PARTITIONS,
            batch,
        )


def _ensure_alert_table(
    spark: SparkSession, folder: str, schema: str, closed_by: str
) -> Table:
    status = F.when(F.col(closed_by).isNull(), "open").otherwise("closed")
    return Table(spark, f"{folder}/alerts", "status", status).ensure(
        StructType.fromDDL(schema)
    )


def _update_battery_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the alerts closed in this batch, then the open alert, or a tombstone with 0 points if none is open.

    The next batch may contain a higher SOC for the latest timestamp. The state therefore stores the latest
    point separately from the alert aggregates that precede it, and the next batch reprocesses that point.
    """
    no_alert = (None, None, 0)
    latest_time, latest_soc, *prior_alert = (
        state.get if state.exists else (None, None, *no_alert)
    )
    partial_maxima = [chunk.groupby("at")["soc"].max() for chunk in chunks]
    if state.exists:
        partial_maxima.append(pd.Series({latest_time: latest_soc}))
    soc_by_time = pd.concat(partial_maxima).groupby(level=0).max().loc[latest_time:]

    # Prepend the alert from the previous batch as one synthetic point that summarizes its points so far.
    opened_at, min_soc, point_count = prior_alert if prior_alert[2] else (0, np.inf, 0)
    times = np.append(opened_at, soc_by_time.index)
    soc = np.append(min_soc, soc_by_time)
    cumulative_counts = np.concatenate([[0], point_count + np.arange(len(times))])
    # Forward-fill: a point between the thresholds inherits the status of the last point outside them.
    ffill_indices = np.maximum.accumulate(
        np.where(
            (soc <= RED_SOC_THRESHOLD) | (soc > GREEN_SOC_THRESHOLD),
            np.arange(len(times)),
            0,
        )
    )
    transitions = np.flatnonzero(
        np.diff(soc[ffill_indices] <= RED_SOC_THRESHOLD, prepend=False)
    )
    starts = transitions[::2]
    ends = np.append(transitions, len(times))[1::2]
    alerts = {
        "opened": times[starts].tolist(),
        "closed": np.append(times.astype(object), None)[ends].tolist(),
        "lowest": np.minimum.reduceat(soc, transitions)[::2].tolist(),
        "points": (cumulative_counts[ends] - cumulative_counts[starts]).tolist(),
    }

    # A point that closed an alert would still close it with a higher SOC, so closed alerts are final.
    is_open = len(transitions) % 2 == 1
    alert_before_latest = no_alert
    if is_open and starts[-1] < len(times) - 1:
        alert_before_latest = (
            alerts["opened"][-1],
            float(soc[starts[-1] : -1].min()),
            alerts["points"][-1] - 1,
        )
    state.update((int(times[-1]), float(soc[-1]), *alert_before_latest))
    if not is_open:
        alerts = {
            name: [*values, 0 if name == "points" else None]
            for name, values in alerts.items()
        }
    yield pd.DataFrame(dict(zip(INVERTER_KEY, key)) | alerts, dtype=object)
