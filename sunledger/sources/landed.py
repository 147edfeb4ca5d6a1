"""Read files from the landing zone and isolate corrupt ones."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunledger.sources.table import empty_dataframe

# The Spark error condition that distinguishes an unreadable file from a cluster failure.
_FILE_READ_ERROR = "FAILED_READ_FILE"


def read_landed_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Return the records from fully readable Parquet files, and the paths of the unreadable files."""
    unreadable_paths = _unreadable(spark, sorted(paths), schema)
    return (
        _read(spark, sorted(set(paths) - set(unreadable_paths)), schema),
        unreadable_paths,
    )


def _unreadable(spark: SparkSession, paths: list[str], schema: StructType) -> list[str]:
    """Find unreadable files by reading all paths at once and bisecting only on failure."""
    try:
        _read(spark, paths, schema).write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        if _FILE_READ_ERROR not in str(error):
            raise
        if len(paths) == 1:
            return paths
        return sorted(
            path
            for group in _parts(paths, str(error))
            for path in _unreadable(spark, group, schema)
        )
    return []


def _parts(paths: list[str], error_message: str) -> list[list[str]]:
    """Isolate the file named in the error, if any, and split the rest in half, since more may be corrupt."""
    error_message = unquote(error_message)
    reported_paths = [
        path for path in paths if path.split(":", 1)[-1].lstrip("/") in error_message
    ][:1]
    remaining_paths = [path for path in paths if path not in reported_paths]
    midpoint = len(remaining_paths) // 2
    return [
        group
        for group in (
            reported_paths,
            remaining_paths[:midpoint],
            remaining_paths[midpoint:],
        )
        if group
    ]


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    if not paths:
        return empty_dataframe(spark, schema)
    # Escape glob metacharacters so that Spark treats each path as a literal file name.
    escaped_paths = [
        path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
        for path in paths
    ]
    return (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", False)
        .parquet(*escaped_paths)
    )
