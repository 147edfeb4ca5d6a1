"""Replay of historical data through a streaming job, for backfills and testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.session import clone_session
from sunledger.sources.files import Folder
from sunledger.sources.table import empty_dataframe
from sunledger.streaming.runner import StreamJob, read_landing_stream, supervise_queries

MIN_BATCHES = 3
_BATCH_ROWS_PER_CORE = 500_000
_BATCH_ROWS_PER_KEY = 1_000_000
_ROWS_PER_STATE_PARTITION = 500_000
_ROWS_PER_FILE = 100_000
_OPEN_FILES_PER_TASK = 64

StartQueriesFn = Callable[[], Sequence[StreamingQuery]]
AttachSourcesFn = Callable[[str, int], StartQueriesFn]


def replay_job(
    job: StreamJob, *inputs: DataFrame, state_key: Sequence[str] = ()
) -> DataFrame:
    """Replay `inputs` as the job's input streams and return its result."""
    tables = {f"input{index}": df for index, df in enumerate(inputs)}

    def attach_sources(landing: str, size: int) -> StartQueriesFn:
        session = _get_sized_session(inputs[0].sparkSession, size)
        streams = [
            read_landing_stream(
                session, f"{landing}/{name}", df.schema, max_batch_bytes=None
            )
            for name, df in tables.items()
        ]
        return lambda: [job.start(*streams)]

    replay(tables, attach_sources, state_key)
    return job.read()


def replay(
    tables: Mapping[str, DataFrame],
    attach_sources: AttachSourcesFn,
    state_key: Sequence[str] = (),
) -> None:
    """Copy `tables` into a landing folder in event-time order, one time slice at a time.

    Slices have roughly equal row counts, and their number is chosen to keep each batch within the cluster's
    capacity. The queries are started for each slice and stop once they have processed it. The copies are
    deleted at the end.

    Args:
        attach_sources: Takes the landing folder, which has one subfolder per table, and the total row count.
            Returns a function that starts the queries.
        state_key: Grouping key of a job that keeps state in Python, where a single task processes all rows
            for a key. If set, enough slices are used to split the largest key into small batches.
    """
    spark = next(iter(tables.values())).sparkSession
    times = reduce(
        DataFrame.union,
        (df.selectExpr("unix_micros(time) AS at") for df in tables.values()),
    )
    size, boundaries = _get_size_and_boundaries(times, MIN_BATCHES)
    rows_per_batch = _BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    batches = math.ceil(
        max(
            size / rows_per_batch,
            _max_rows_per_key(tables.values(), state_key) / _BATCH_ROWS_PER_KEY,
        )
    )
    if batches > MIN_BATCHES:
        _, boundaries = _get_size_and_boundaries(times, batches)

    with Folder.temporary(spark, "replay") as folder:
        for name, df in tables.items():
            folder.make(f"landing/{name}")
            _write_time_slices(df, boundaries, f"{folder.path}/waiting/{name}")
        start_queries = attach_sources(f"{folder.path}/landing", size)
        for slice_index in range(len(boundaries) + 1):
            for name in tables:
                staging_path = f"waiting/{name}/stretch={slice_index}"
                if folder.exists(staging_path) and not folder.rename(
                    staging_path, f"landing/{name}/{slice_index}"
                ):
                    raise OSError(f"Could not land {folder.path}/{staging_path}")
            supervise_queries(start_queries())


def _write_time_slices(rows: DataFrame, boundaries: list[int], path: str) -> None:
    """Write `rows` to `path`, partitioned by time slice.

    Concurrent file writers let each task keep one file open per slice instead of sorting its input. Files are kept
    small because a row group cannot be split, and the task that reads it may have to hold all its rows in memory.
    """
    session = clone_session(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK},
    )
    # The union with an empty DataFrame binds the rows to the cloned session.
    sliced = (
        empty_dataframe(session, rows.schema)
        .union(rows)
        .withColumn("stretch", F.expr(_slice_index_sql(boundaries)))
    )
    sliced.write.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
        "stretch"
    ).parquet(path)


def _max_rows_per_key(tables: Iterable[DataFrame], key: Sequence[str]) -> int:
    keyed_tables = [df for df in tables if key and set(key) <= set(df.columns)]
    max_counts = [
        df.groupBy(*key).count().select(F.max("count")).first()[0]
        for df in keyed_tables
    ]
    return max(filter(None, max_counts), default=0)


def _get_size_and_boundaries(times: DataFrame, batches: int) -> tuple[int, list[int]]:
    quantiles = [index / batches for index in range(1, batches)]
    size, boundaries = times.select(
        F.count("*"), F.percentile_approx("at", quantiles, 100 * batches)
    ).first()
    return size, sorted(set(boundaries or []))


def _slice_index_sql(boundaries: list[int], first: int = 0) -> str:
    """Build a binary-search SQL expression that counts the sorted `boundaries` earlier than a row's time."""
    if not boundaries:
        return str(first)
    middle = len(boundaries) // 2
    upper_sql = _slice_index_sql(boundaries[middle + 1 :], first + middle + 1)
    lower_sql = _slice_index_sql(boundaries[:middle], first)
    return f"if(unix_micros(time) > {boundaries[middle]}, {upper_sql}, {lower_sql})"


def _get_sized_session(spark: SparkSession, size: int) -> SparkSession:
    """Return a session for streaming `size` rows: either `spark` or a clone with fewer shuffle partitions.

    Every state store partition commits files on every batch, so small inputs get only as many partitions as needed.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size // _ROWS_PER_STATE_PARTITION
    )
    return (
        spark
        if int(spark.conf.get(conf_key)) <= num_partitions
        else clone_session(spark, {conf_key: num_partitions})
    )
