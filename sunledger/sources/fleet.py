"""Typed access to a folder of fleet tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.clock import EPOCH
from sunledger.functions.grading import LOOKBACK_S
from sunledger.operators.periods import ReportTime, filter_time_range, get_time_range
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources import lookups, schemas
from sunledger.sources.files import Folder
from sunledger.sources.site_filter import filter_by_site_pattern
from sunledger.sources.table import Table, Version


def read_table(
    spark: SparkSession, folder: str, name: str, strict: bool = False
) -> DataFrame:
    """Read the table `name` with its declared schema.

    It may be plain Parquet at `<folder>/<name>.parquet` or `<folder>/<name>`, or a stored table at
    `<folder>/<name>`. Columns missing from older Parquet files are read as null; with `strict`, a missing
    or mistyped column raises an error. A missing lookup table falls back to the built-in one.
    """
    declared_schema = schemas.SCHEMAS_BY_NAME[name]
    path = f"{folder}/{name}"
    base_folder = Folder(spark, folder)
    if base_folder.exists(f"{name}.parquet"):
        path += ".parquet"
    elif name in lookups.LOOKUPS_BY_NAME and not base_folder.exists(name):
        return lookups.LOOKUPS_BY_NAME[name](spark)
    elif (table := Table(spark, path)).exists():
        schemas.require_columns(table.version().schema, declared_schema, path)
        return table.read()
    reader = spark.read.option("recursiveFileLookup", name in schemas.LANDING_TABLES)
    if strict:
        schemas.require_columns(reader.parquet(path).schema, declared_schema, path)
    return reader.schema(declared_schema).parquet(path)


def spread(records: DataFrame) -> DataFrame:
    """Repartition JSON records across all cores if they have too few partitions, since parsing is CPU-bound."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return (
        records.repartition(parallelism)
        if records.rdd.getNumPartitions() < parallelism
        else records
    )


class Fleet:
    """The tables in one folder, with sites, readings and weather filtered according to `settings`.

    Stored readings are pinned to the first version read, so all reports from one `Fleet` use the same snapshot.

    Args:
        strict: Validate each table's schema before reading it. Used by jobs that publish tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        strict: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._settings = settings
        self._strict = strict

    def table(self, name: str) -> DataFrame:
        """Read a table by name, unfiltered."""
        return read_table(self._spark, self._folder, name, self._strict)

    @cached_property
    def sites(self) -> DataFrame:
        """The site registry."""
        return self._selected(self.table("sites"))

    @cached_property
    def readings(self) -> DataFrame:
        """All stored inverter readings."""
        return self.readings_since(None)

    @cached_property
    def todays_readings(self) -> DataFrame:
        """Today's readings, plus the lookback into the previous day that live reports need just after midnight."""
        return self.readings_since(
            self.report_time.local(self.report_time.today)
            - timedelta(seconds=LOOKBACK_S)
        )

    @cached_property
    def months_readings(self) -> DataFrame:
        """Month-to-date readings, with the same lookback as `todays_readings`."""
        return self.readings_since(
            self.report_time.month_start - timedelta(seconds=LOOKBACK_S)
        )

    def readings_since(self, start: datetime | None) -> DataFrame:
        """Return the readings at or after `start`. In a store, other date partitions are pruned before file listing."""
        end = self._settings.as_of
        table, version = self._stored_readings
        if version.number:
            schemas.require_columns(version.schema, schemas.READINGS, table.path)
            df = table.read(version.days_during(start, end), version)
        else:
            df = self.table("solar_readings")
        return self._selected(filter_time_range(df, start, end))

    @cached_property
    def weather(self) -> DataFrame:
        """The stored weather observations."""
        return self._selected(
            filter_time_range(self.table("weather_readings"), last=self._settings.as_of)
        )

    @cached_property
    def report_time(self) -> ReportTime:
        """The configured report time, falling back to the latest reading's timestamp across all sites."""
        return ReportTime(
            self._settings.as_of or self._settings.now or self._newest_time(),
            self._settings.zone,
        )

    @cached_property
    def _stored_readings(self) -> tuple[Table, Version]:
        table = Table(self._spark, f"{self._folder}/solar_readings")
        return table, table.version()

    def _newest_time(self) -> datetime:
        table, version = self._stored_readings
        days = version.partitions
        time_range = get_time_range(
            table.read([max(days)], version) if days else self.table("solar_readings")
        )
        return time_range.last if time_range else EPOCH

    def _selected(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._settings.sites is None
            else filter_by_site_pattern(df, self._settings.sites)
        )


def read_site_readings(
    spark: SparkSession, store_path: str, pattern: str, after: datetime, until: datetime
) -> DataFrame:
    """Read the stored readings in `(after, until]` for sites matching `pattern`, including unregistered sites."""
    fleet = Fleet(spark, store_path, Settings(as_of=until, sites=pattern))
    return fleet.readings_since(after + timedelta.resolution).select(
        *schemas.READINGS.names
    )
