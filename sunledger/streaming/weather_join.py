"""Interval join of the weather stream with the readings stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import DEFAULT_ZONE, HOUR, period_start, add_seconds
from sunledger.functions.measures import pv_power
from sunledger.functions.rounding import to_hundredths, coalesce_zero
from sunledger.operators.periods import daily_spans
from sunledger.sources.table import Batch, DatedTable
from sunledger.streaming.revisions import RevisedSeries
from sunledger.streaming.runner import for_each_batch

JOIN_WINDOW_S = 900

_BUCKET_S = 2 * HOUR
_BUCKET_KEY = ["site_name", "block"]
# Readings sort last on timestamp ties, so the join window includes its start and excludes its end.
_OPENS, _CLOSES, _READING = range(3)


class WeatherJoin:
    """Maintains the mean solar power in the 15 minutes after each weather observation.

    Both streams are appended to a single events table, from which each batch recomputes the observations
    it affects. An observation is therefore emitted immediately and updated as readings arrive, regardless
    of the lag between the streams. A watermarked join would delay the output and drop late data.
    """

    READING_COLUMNS = ["time", "site_name", "pv1_power", "pv2_power"]
    WEATHER_COLUMNS = ["time", "site_name", "solar_rad"]
    SCHEMA = "site_name string, time timestamp, solar_rad decimal(8,2), readings long, mean_pv_w double"

    def __init__(
        self, spark: SparkSession, job_dir: str, zone: str = DEFAULT_ZONE
    ) -> None:
        self._folder = job_dir
        self._events = DatedTable(spark, f"{job_dir}/events", zone, ["time"])
        self.series = RevisedSeries(spark, f"{job_dir}/observations", self.SCHEMA, zone)

    def start(
        self, weather_df: DataFrame, readings_df: DataFrame, every_s: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query over the weather and readings streams."""
        observations_df = weather_df.select(
            *self.WEATHER_COLUMNS, F.lit(True).alias("is_observation")
        )
        # Integer hundredths of a watt sum exactly, so running totals can be subtracted without rounding error.
        power_df = readings_df.select(
            "time", "site_name", to_hundredths(pv_power()).alias("pv_sum")
        )
        events_df = observations_df.unionByName(power_df, allowMissingColumns=True)
        return for_each_batch(
            events_df, self._update, self._folder, every_s, cache=False
        )

    def read(self) -> DataFrame:
        """Return one row per site and observation time."""
        return self.series.read()

    def _update(self, events_df: DataFrame, batch: Batch) -> None:
        events_df = events_df.dropna(subset=["site_name", "time"])
        # A reading affects observations up to `JOIN_WINDOW_S` earlier, and an observation needs readings up to that much later.
        stored_df = self._events.ensure(events_df.schema).around(
            daily_spans(events_df), margin=timedelta(seconds=JOIN_WINDOW_S)
        )
        # Append the events last, so a replayed batch whose revision is still pending does not count its own events twice.
        self.series.revise(
            recompute_affected_observations(
                events_df, stored_df.select(*events_df.columns)
            ),
            batch,
        )
        self._events.append(events_df, batch, shuffle=False)
        self._events.merge_small()


def recompute_affected_observations(
    new_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return each observation affected by `new_df`, with the reading count and mean power in its join window.

    Events are shuffled once, by site and `_BUCKET_S` time bucket. An observation's aggregates are the difference
    between the bucket's running totals at the end and start of its window, which avoids a range join.
    """
    new_df = _in_blocks(new_df)
    context_df = _in_blocks(stored_df).join(
        new_df.select(*_BUCKET_KEY).distinct(), _BUCKET_KEY, "left_semi"
    )
    events_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        context_df.withColumn("is_new", F.lit(False))
    )

    role = F.col("role")
    is_reading = role == _READING
    roles = F.when(F.col("is_observation"), F.lit([_OPENS, _CLOSES])).otherwise(
        F.lit([_READING])
    )
    bucket_window = Window.partitionBy(*_BUCKET_KEY).orderBy("moment", "role")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "readings": F.count_if(is_reading),
        "new_readings": F.count_if(is_reading & F.col("is_new")),
        "pv_n": F.count("pv_sum"),
        "pv_total": F.sum(coalesce_zero("pv_sum")),
    }

    def window_delta(name: str) -> Column:
        return F.max(F.when(role == _CLOSES, F.col(name))) - F.max(
            F.when(role == _OPENS, F.col(name))
        )

    return (
        events_df.repartition(*_BUCKET_KEY)
        .withColumn("role", F.explode(roles))
        .withColumn(
            "moment",
            F.when(role == _CLOSES, add_seconds("time", JOIN_WINDOW_S)).otherwise(
                F.col("time")
            ),
        )
        .withColumns(
            {name: total.over(cumulative_window) for name, total in totals.items()}
        )
        .filter(~is_reading)
        .groupBy(*_BUCKET_KEY, "time")
        .agg(
            F.max("solar_rad").alias("solar_rad"),
            window_delta("readings").alias("readings"),
            F.try_divide(window_delta("pv_total") / 100, window_delta("pv_n")).alias(
                "mean_pv_w"
            ),
            (F.max("is_new") | (window_delta("new_readings") > 0)).alias("has_changed"),
        )
        .filter("has_changed")
        .drop("block", "has_changed")
    )


def _in_blocks(events_df: DataFrame) -> DataFrame:
    """Add the time bucket column `block`.

    A reading just after a bucket boundary is replicated to the previous bucket, whose observations it may match.
    """
    own_bucket, lookback_bucket = (
        F.unix_seconds(period_start(_BUCKET_S, add_seconds("time", -lookback_s)))
        for lookback_s in (0, JOIN_WINDOW_S)
    )
    buckets = F.when(
        F.col("is_observation") | (own_bucket == lookback_bucket), F.array(own_bucket)
    ).otherwise(F.array(own_bucket, lookback_bucket))
    return events_df.withColumn("block", F.explode(buckets))
