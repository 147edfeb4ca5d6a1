"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes each change to a new folder under `data/`. A small numbered manifest under `_versions/`
then lists the folders that make up the table, and readers use the latest manifest. This provides
snapshot isolation: changes are atomic, a job can read the table it is rewriting, and nothing is deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.functions.clock import local_day
from sunledger.operators.periods import (
    STORED_DAY,
    TimeRange,
    filter_time_range,
    get_partition_date_bounds,
)
from sunledger.session import configure
from sunledger.sources.files import Folder
from sunledger.sources.schemas import require_columns

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PUBLISH_ATTEMPTS = 10
_WRITE_PARALLELISM = 8
# A load skips the shuffle only if both limits hold: average rows per file, and values sorted by any one task.
_MIN_ROWS_PER_FILE = 10_000
_MAX_VALUES_PER_TASK = 40_000_000
# The first letter of a write ID is its compaction generation, from `w` (never compacted) to `z`.
_GENERATIONS = "wxyz"
_publish_lock = threading.Lock()


class ConcurrentRewriteError(RuntimeError):
    """Raised on a write conflict with another job. Nothing was committed; rerun the job."""


class Batch(NamedTuple):
    """A writer ID and batch number for idempotent writes. A table commits each batch at most once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 means that the table does not exist yet."""

    number: int = 0
    fields: list[dict] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    sort_by: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson({"fields": self.fields})

    @property
    def partitions(self) -> list[str]:
        """The partition value of each folder, as a string."""
        return [folder.rpartition("=")[2] for folder in self.folders]

    def days_during(
        self, start: datetime | None, end: datetime | None
    ) -> list[str] | None:
        """Return the date partitions that may contain times from `start` to `end`, or None for all partitions."""
        if start is None and end is None:
            return None
        min_date, max_date = map(str, get_partition_date_bounds(start, end))
        return [day for day in set(self.partitions) if min_date <= day <= max_date]

    def folders_of(self, partitions: Iterable | None) -> list[str]:
        """Return the folders for the given partition values, or all folders if `partitions` is None."""
        if partitions is None:
            return self.folders
        selected = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder, partition in zip(self.folders, self.partitions)
            if partition in selected
        ]


class Table:
    """A Parquet table with atomic appends and overwrites.

    Args:
        partition_by: A low-cardinality partition column, such as a date.
        partition_value: An expression that derives the partition column if the input does not include it.
        sort_by: The sort order within files, which lets Parquet statistics skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._partition_by = partition_by
        self._partition_value = partition_value
        self._sort_by = sort_by
        self._known = Version()

    def version(self) -> Version:
        """Return the latest version. Numbers are consecutive, so exponential search avoids a full listing."""
        cached = self._known
        start = cached.number or self._oldest_number()
        step = 1
        while self._is_published(start + step):
            step *= 2
        latest = start + bisect_left(
            range(start + 1, start + step),
            True,
            key=lambda n: not self._is_published(n),
        )
        if latest != cached.number:
            cached = self._known = Version(
                **json.loads(self._folder.read_text(_version_file(latest)))
            )
        return cached

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.version().number > 0

    def ensure(self, schema: StructType) -> Table:
        """Create the table if it does not exist, or add any missing columns. Existing rows are unchanged."""
        if not set(schema.names) <= set(self.version().schema.names):
            self._publish(
                self._with_partition(empty_dataframe(self.spark, schema)).schema,
                [],
                [],
                None,
            )
        require_columns(self.version().schema, schema, self.path)
        return self

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits do not affect the returned DataFrame."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(version.folders_of(partitions), version.schema)

    def written_since(self, base_version: Version) -> DataFrame:
        """Return the rows written after `base_version`."""
        current = self.version()
        return self._scan(
            sorted(set(current.folders) - set(base_version.folders)), current.schema
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values that `df` would be written to."""
        return [
            row[0]
            for row in self._with_partition(df)
            .select(self._partition_by)
            .distinct()
            .collect()
        ]

    def append(
        self, df: DataFrame, batch: Batch | None = None, shuffle: bool = True
    ) -> None:
        """Append rows, unless `batch` has already been committed."""
        self.replace(df, partitions=[], batch=batch, shuffle=shuffle)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        batch: Batch | None = None,
        based_on: Version | None = None,
        check: Callable[[DataFrame], None] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with `df`.

        Args:
            batch: If this batch has already been committed, the call is a no-op.
            based_on: The version that `df` was read from. Rows appended since then are preserved.
            check: A validation callback that receives the written rows and can raise to abort the commit.
            shuffle: Rebalance each partition's rows into a few files. If False, each task sorts and writes its
                own rows, which suits input that is already evenly distributed with few partitions per task.
        """
        snapshot = based_on or self.version()
        if batch and snapshot.batches.get(batch.writer, -1) >= batch.number:
            return
        df = self._with_partition(df)
        new_folders = self._write(df, shuffle=shuffle)
        if check:
            check(self._scan(new_folders, df.schema))
        self._publish(df.schema, new_folders, snapshot.folders_of(partitions), batch)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: list | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same key. Only the affected partitions are rewritten."""
        snapshot = self.version()
        if self._partition_by and partitions is None:
            partitions = self.partitions_of(df)
        if snapshot.number:
            unchanged_df = self.read(partitions, snapshot).join(
                df.select(*key_columns), list(key_columns), "left_anti"
            )
            df = self._with_partition(df).unionByName(
                unchanged_df, allowMissingColumns=True
            )
        self.replace(df, partitions, batch, based_on=snapshot)

    def compact(self) -> None:
        """Compact each partition that spans multiple folders. Safe to run concurrently with appends."""
        snapshot = self.version()
        if not self._partition_by:
            if len(snapshot.folders) > 1:
                self.replace(self.read(version=snapshot), based_on=snapshot)
            return
        if fragmented := [
            partition
            for partition, count in Counter(snapshot.partitions).items()
            if count > 1
        ]:
            self.replace(self.read(fragmented, snapshot), fragmented, based_on=snapshot)

    def merge_small(
        self, fan_in: int = 16, reduce: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact a partition's same-generation folders once there are `fan_in` of them, applying `reduce` if given.

        Long-running append jobs call this after each batch. Tiered compaction limits each partition to a few dozen
        folders and rewrites a row only once per generation. Folders that another job rewrote first are skipped.
        """
        for generation in range(len(_GENERATIONS)):
            snapshot, by_partition = self.version(), defaultdict(list)
            for folder in snapshot.folders:
                if folder.startswith(f"write={_GENERATIONS[generation]}"):
                    by_partition[folder.partition("/")[2]].append(folder)
            if to_merge := [
                folder
                for group in by_partition.values()
                if len(group) >= fan_in
                for folder in group
            ]:
                df = self._scan(to_merge, snapshot.schema)
                df = self._with_partition(reduce(df)) if reduce else df
                new_folders = self._write(
                    df, min(generation + 1, len(_GENERATIONS) - 1)
                )
                with suppress(ConcurrentRewriteError):
                    self._publish(snapshot.schema, new_folders, to_merge, None)

    def live_folders(self) -> list[str]:
        """Return the data paths of the current version, for external readers."""
        return [f"{self.path}/data/{folder}" for folder in self.version().folders]

    def retired_paths(self) -> list[str]:
        """Return unreferenced folders and old manifests. Delete them only while no job is using the table."""
        current = self.version()
        all_folders = {
            folder
            for write_dir in self._folder.children("data")
            for folder in self._folders_in(write_dir)
        }
        unreferenced_folders = [
            f"data/{folder}" for folder in sorted(all_folders - set(current.folders))
        ]
        old_manifests = [
            _version_file(number)
            for number in self._numbers()
            if number < current.number
        ]
        return [f"{self.path}/{name}" for name in unreferenced_folders + old_manifests]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self._partition_value is None:
            return df
        return df.withColumn(self._partition_by, self._partition_value)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _write(
        self, df: DataFrame, generation: int = 0, shuffle: bool = True
    ) -> list[str]:
        configure(df.sparkSession)
        partition_columns = [self._partition_by] if self._partition_by else []
        if partition_columns and shuffle:
            # `_lane` is a salt. Rebalancing coalesces small shuffle partitions into few files and splits skewed ones.
            salted_df = df.withColumn(
                "_lane", F.spark_partition_id() % _WRITE_PARALLELISM
            )
            df = salted_df.hint("rebalance", *partition_columns, "_lane").drop("_lane")
        if partition_columns:
            df = df.sortWithinPartitions(*partition_columns, *self._sort_by)
        write_dir = f"write={_GENERATIONS[generation]}{uuid.uuid4().hex}"
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/data/{write_dir}")
        return self._folders_in(write_dir)

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self._partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._folder.children(f"data/{write_dir}")
            if "=" in name
        ]

    def _publish(
        self,
        schema: StructType,
        added: list[str],
        removed: list[str],
        batch: Batch | None,
    ) -> None:
        for _ in range(_MAX_PUBLISH_ATTEMPTS):
            with _publish_lock:
                current = self.version()
                if not set(removed) <= set(current.folders):
                    break
                next_version = Version(
                    number=current.number + 1,
                    fields=_merge_schemas(
                        current.schema, schema, self.path
                    ).jsonValue()["fields"],
                    folders=sorted(
                        set(current.folders).difference(removed).union(added)
                    ),
                    batches=current.batches | dict([batch] if batch else []),
                    sort_by=list(self._sort_by or current.sort_by),
                )
                temp_path = f"_versions/draft-{uuid.uuid4().hex}"
                self._folder.write_text(temp_path, json.dumps(asdict(next_version)))
                if self._folder.rename(temp_path, _version_file(next_version.number)):
                    self._known = next_version
                    return
        raise ConcurrentRewriteError(self.path)

    def _is_published(self, number: int) -> bool:
        return self._folder.exists(_version_file(number))

    def _numbers(self) -> list[int]:
        file_names = self._folder.children("_versions")
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]

    def _oldest_number(self) -> int:
        return 1 if self._is_published(1) else min(self._numbers(), default=0)


class DatedTable(Table):
    """A time series table partitioned by the local date of its `time` column."""

    def __init__(
        self, spark: SparkSession, path: str, zone: str, sort_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, STORED_DAY, local_day(zone), sort_by)
        self._zone = ZoneInfo(zone)

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table with a DataFrame read directly from files.

        Rows are first counted per task and date. They are shuffled only if writing from the input tasks
        would produce many small files or give one task too much data to sort.
        """
        file_stats_df = df.groupBy(
            F.spark_partition_id().alias("task"), self._partition_value
        ).count()
        task_stats_df = file_stats_df.groupBy("task").agg(
            F.sum("count").alias("size"), F.count("*").alias("files")
        )
        meets_min_file_size = F.sum("size") >= F.sum("files") * _MIN_ROWS_PER_FILE
        within_task_limit = F.max("size") * len(df.columns) <= _MAX_VALUES_PER_TASK
        self.replace(
            df,
            shuffle=not task_stats_df.select(
                meets_min_file_size & within_task_limit
            ).first()[0],
        )

    def within(self, df: DataFrame, days: Sequence) -> DataFrame:
        """Filter `df` to the rows that belong to the given date partitions."""
        return df.filter(self._partition_value.isin(days))

    def since(self, start: datetime) -> DataFrame:
        """Read the rows at or after `start`. Earlier partitions are pruned before file listing."""
        version = self.version()
        return filter_time_range(
            self.read(version.days_during(start, None), version), start
        )

    def around(
        self, time_ranges: Sequence[TimeRange], margin: timedelta = timedelta()
    ) -> DataFrame:
        """Read a superset of the rows within `margin` of any time range. Other dates are pruned before file listing."""
        if not time_ranges:
            return self.read([])
        days = set()
        for start, end in time_ranges:
            start_day, end_day = (
                time.astimezone(self._zone).date()
                for time in (start - margin, end + margin)
            )
            days.update(
                start_day + timedelta(days=offset)
                for offset in range((end_day - start_day).days + 1)
            )
        return filter_time_range(
            self.read(days),
            min(time_ranges).first - margin,
            max(time_ranges).last + margin,
        )


def load_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table with the partitioning and sort order it was written with."""
    version = Table(spark, path).version()
    partition_dir = version.folders[0].partition("/")[2] if version.folders else ""
    return Table(
        spark,
        path,
        partition_by=partition_dir.partition("=")[0] or None,
        sort_by=version.sort_by,
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _merge_schemas(
    existing: StructType, incoming: StructType, table_name: str
) -> StructType:
    """Append the new columns of `incoming` to `existing`. Column type changes are rejected."""
    merged = StructType(
        existing.fields
        + [column for column in incoming if column.name not in existing.names]
    )
    require_columns(merged, incoming, table_name)
    return merged.toNullable()
