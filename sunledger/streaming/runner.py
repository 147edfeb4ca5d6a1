"""Shared utilities for streaming jobs: landing directory readers and micro-batch processing."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from sunledger.session import cached
from sunledger.sources.table import Batch, empty_dataframe

# Cap the micro-batch size when processing a backlog, which bounds the data a single key sends to a task.
MAX_BATCH_BYTES = 2**30

_IDLE_CHECK_S = 0.05
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class StreamJob(Protocol):
    """A streaming job that maintains a single result table."""

    def start(self, *streams: DataFrame, every_s: int | None = None) -> StreamingQuery:
        """Start the streaming query. If `every_s` is None, process the available data and stop."""

    def read(self) -> DataFrame:
        """Return the current result."""


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir`, oldest first."""
    return _build_stream_reader(spark, schema, max_batch_bytes).parquet(landing_dir)


def read_file_path_stream(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Like `read_landing_stream`, but return only each file's `path` as a URI, without opening the file."""
    return (
        _build_stream_reader(spark, _FILE_SCHEMA, max_batch_bytes)
        .format("binaryFile")
        .load(landing_dir)
        .select("path")
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    job_dir: str,
    every_s: int | None,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that passes each non-empty micro-batch to `handler`.

    Spark replays interrupted batches, so `handler` must be idempotent. The `Batch` it receives
    identifies the checkpoint and the batch, which lets a table skip duplicate writes.

    Args:
        job_dir: Parent directory of the query's checkpoint.
        every_s: Trigger interval in seconds. If None, the query processes the available data and stops.
        cache: Fully materialize each batch once, as stateful streams require. For a plain scan,
            rereading is cheaper than caching.
    """
    spark = stream_df.sparkSession

    def process_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # A stateful query runs in a cloned session with adaptive query execution (AQE) disabled. The
        # union rebinds the batch to the caller's session, where AQE splits skewed joins and writes.
        batch_df = empty_dataframe(spark, micro_batch_df.schema).union(micro_batch_df)
        if cache:
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch)
        elif not batch_df.isEmpty():
            handler(batch_df, batch)

    trigger = (
        {"availableNow": True}
        if every_s is None
        else {"processingTime": f"{every_s} seconds"}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def supervise_queries(
    queries: Sequence[StreamingQuery],
    stop_event: threading.Event | None = None,
    grace_period_s: float = 120,
) -> None:
    """Block until all queries terminate, one fails or `stop_event` is set, then stop any still active.

    Query failures propagate to the caller. Queries have `grace_period_s` seconds to finish their current
    batch; a batch interrupted after that is replayed on restart.
    """
    active_queries = list(queries)
    try:
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        deadline = time.monotonic() + grace_period_s
        while active_queries := [query for query in active_queries if query.isActive]:
            for query in active_queries:
                if not query.status["isTriggerActive"] or time.monotonic() > deadline:
                    query.stop()
            time.sleep(_IDLE_CHECK_S)


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )
