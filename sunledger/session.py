"""Spark session setup and helpers for caching, checkpointing and scratch paths."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Settings that the library applies to every session it is given.
REQUIRED_CONF = {
    # Keep the last value of a duplicate JSON key; by default the document would be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce small partitions and split skewed ones in cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, which makes decoding rows of 28 measures several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

RECOMMENDED_CONF = {
    **REQUIRED_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("sunledger").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def configure(spark: SparkSession) -> None:
    """Apply `REQUIRED_CONF`."""
    for name, value in REQUIRED_CONF.items():
        spark.conf.set(name, value)


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Clone the session with `conf` overrides. Jobs running on the original session are unaffected."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **conf}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits small enough for each task to sort in memory."""
    return clone_session(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's scratch tables."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    # Re-alias the columns to avoid ambiguous references when the result is joined with its source DataFrame.
    return rows.checkpoint().toDF(*rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for a block that runs several actions on them, and unpersist on exit."""
    configure(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shipped(function: Callable) -> Callable:
    """Register a task function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
