"""Streaming jobs that log the collector's per-site weather throttling and per-inverter poll sampling.

Both jobs keep their state in tables rather than in the streaming state store. Hot keys are therefore distributed
across tasks as in any batch job, and late records are handled like on-time ones regardless of batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.functions.clock import DEFAULT_ZONE, add_seconds
from sunledger.operators.asof import asof_join
from sunledger.operators.periods import daily_spans, get_time_range
from sunledger.plans.ingest import cloud, weather
from sunledger.plans.ingest.poll_counter import PollCounter
from sunledger.session import cached, checkpoint_to_shared_folder
from sunledger.sources.schemas import SITE_KEY
from sunledger.sources.table import Batch, DatedTable, Table
from sunledger.streaming.runner import for_each_batch

ACCEPTED = "accepted"
TOO_SOON = "too_soon"
FAILED = "failed"

_SITE_TIME_KEY = ["site_name", "time"]


class WeatherThrottle:
    """Logs the throttle decision for every weather fetch.

    A late fetch must also be at least the minimum interval away from accepted fetches with later timestamps.
    """

    SCHEMA = "fetch_id long, time timestamp, site_name string, decision string, last_accepted timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = DEFAULT_ZONE,
        interval_s: int = weather.MIN_FETCH_INTERVAL_S,
    ) -> None:
        self._folder = folder
        self._interval_s = interval_s
        self._schema = StructType.fromDDL(self.SCHEMA)
        self._decisions = DatedTable(spark, f"{folder}/decisions", zone).ensure(
            self._schema
        )
        self._clocks = Table(spark, f"{folder}/clocks").ensure(
            StructType([self._schema[name] for name in _SITE_TIME_KEY])
        )

    def start(self, fetches: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of landed weather fetches."""
        valid_fetches = fetches.dropna(subset=["fetch_id", "time"])
        return for_each_batch(
            valid_fetches, self._decide, self._folder, every_s, cache=False
        )

    def read(self) -> DataFrame:
        """Return one row per fetch. `last_accepted` is the value known when the fetch was processed."""
        return self._decisions.read().select(*self._schema.names)

    def _decide(self, fetches: DataFrame, batch: Batch) -> None:
        lookback_start = get_time_range(fetches).first - timedelta(
            seconds=self._interval_s
        )
        recent_decisions = self._decisions.since(lookback_start)
        new_fetches = weather.decoded_once(
            fetches.join(recent_decisions, "fetch_id", "left_anti"), "UTC"
        )
        new_fetches = checkpoint_to_shared_folder(
            new_fetches.select("fetch_id", *_SITE_TIME_KEY, "decodes")
        )
        # `last_accepted` and the clocks table also supply each site's last accepted fetch before the lookback window.
        accepted_times = (
            _filter_accepted(recent_decisions)
            .union(recent_decisions.select("site_name", "last_accepted"))
            .union(self._clocks.read())
        )
        self._decisions.append(
            _decisions(
                new_fetches, accepted_times.dropna().distinct(), self._interval_s
            ),
            batch,
        )

        updated_times = _filter_accepted(self._decisions.since(lookback_start)).union(
            self._clocks.read()
        )
        self._clocks.replace(
            updated_times.groupBy("site_name").agg(F.max("time").alias("time"))
        )
        self._decisions.merge_small()


class PollSampler:
    """Logs the cloud polls sampled for temperature readings. A late poll continues its inverter's poll count."""

    SCHEMA = "poll_id long, time timestamp, site_name string, inverter_sn string, poll_number long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = DEFAULT_ZONE,
        sample_interval: int = cloud.TEMPERATURE_SAMPLE_INTERVAL,
    ) -> None:
        self._folder = folder
        self._every = sample_interval
        self._schema = StructType.fromDDL(self.SCHEMA)
        self._counter = PollCounter(spark, f"{folder}/poll_counts")
        self._counted = DatedTable(spark, f"{folder}/counted_polls", zone).ensure(
            self._schema
        )

    def start(self, polls: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the query on a stream of landed cloud polls."""
        return for_each_batch(polls, self._count, self._folder, every_s, cache=False)

    def read(self) -> DataFrame:
        """Return one row per sampled poll."""
        numbered_polls = self._counted.read().select(*self._schema.names)
        return numbered_polls.filter(
            cloud.is_sampled(F.col("poll_number"), self._every)
        )

    def _count(self, polls: DataFrame, batch: Batch) -> None:
        new_polls = polls.join(
            self._counted.around(daily_spans(polls)), "poll_id", "left_anti"
        )
        decoded = cloud.decoded_once(
            new_polls, ["poll_id", "time", *cloud.DEVICE_KEYS, "outcome"]
        )
        with cached(decoded.filter(cloud.is_usable())) as usable_polls:
            self._counted.append(
                usable_polls.join(self._counter.number(usable_polls), "poll_id").drop(
                    "outcome"
                ),
                batch,
            )
        self._counted.merge_small()


def _filter_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("decision") == ACCEPTED).select(*_SITE_TIME_KEY)


def _decisions(
    fetches: DataFrame, previously_accepted: DataFrame, interval_s: int
) -> DataFrame:
    """Return each decoded fetch's `decision` and its site's preceding `last_accepted` time, by time and ID order."""
    newly_accepted = checkpoint_to_shared_folder(
        weather.throttle_fetches(fetches, previously_accepted, interval_s)
    )
    accepted = newly_accepted.withColumnRenamed("fetch_id", "winner").unionByName(
        previously_accepted.withColumn("is_settled", F.lit(True)),
        allowMissingColumns=True,
    )
    shifted_fetches = fetches.join(accepted, _SITE_TIME_KEY, "left").withColumns(
        {"own_time": F.col("time"), "time": F.expr("time - INTERVAL 1 MICROSECOND")}
    )
    last_accepted = F.expr(
        "if(is_settled OR winner < fetch_id, own_time, earlier.time)"
    )
    decision = (
        F.when(F.col("winner") == F.col("fetch_id"), ACCEPTED)
        .when(
            F.col("decodes")
            | (F.col("own_time") < add_seconds(last_accepted, interval_s)),
            TOO_SOON,
        )
        .otherwise(FAILED)
    )
    return asof_join(shifted_fetches, accepted, SITE_KEY, [], "earlier").select(
        "fetch_id",
        F.col("own_time").alias("time"),
        "site_name",
        decision.alias("decision"),
        last_accepted.alias("last_accepted"),
    )
