"""Assign sequence numbers to each inverter's cloud polls across batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR
from sunledger.operators.sequence import with_row_number
from sunledger.plans.ingest.cloud import DEVICE_KEYS
from sunledger.sources.table import Table


class PollCounter:
    """A state table with each inverter's running poll count and the numbers assigned to the last batch.

    A batch is numbered before its polls are stored. If the job stops in between, the retried batch reuses the
    saved numbers, so no poll is counted twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path)

    def number(self, polls: DataFrame) -> DataFrame:
        """Return `poll_id` and `poll_number` for distinct new polls, continuing each sequence in time and id order."""
        polls = polls.select(*DEVICE_KEYS, "time", "poll_id").dropna()
        base_version = self._table.version()
        if base_version.number:
            state = self._table.read(version=base_version)
            # Filter explicitly: the join would infer this for only one use of the counts, so Spark would compute them twice.
            device_state = state.filter(
                " AND ".join(f"{name} IS NOT NULL" for name in DEVICE_KEYS)
            )
            counts = device_state.groupBy(*DEVICE_KEYS).agg(
                F.max("poll_number").alias("counted")
            )
            new_polls = _assign_poll_numbers(
                polls.join(state, "poll_id", "left_anti")
            ).join(counts, DEVICE_KEYS, "left")
            new_state = (
                new_polls.selectExpr(
                    *DEVICE_KEYS,
                    "poll_id",
                    "poll_number + coalesce(counted, 0) AS poll_number",
                )
                .unionByName(state.join(polls, "poll_id", "left_semi"))
                .unionByName(
                    counts.withColumnRenamed("counted", "poll_number"),
                    allowMissingColumns=True,
                )
            )
        else:
            new_state = _assign_poll_numbers(polls)
        self._table.replace(new_state, based_on=base_version)
        return self._table.read().select("poll_id", "poll_number").dropna()


def _assign_poll_numbers(polls: DataFrame) -> DataFrame:
    return with_row_number(
        polls, DEVICE_KEYS, "poll_number", then_by=["poll_id"], slice_s=HOUR
    ).drop("time")
