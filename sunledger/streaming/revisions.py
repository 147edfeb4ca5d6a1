"""A per-site time series that supports late corrections through merge-on-read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.operators.latest import get_max_row_per_key
from sunledger.sources.table import Batch, DatedTable

_KEY = ["site_name", "time"]


class RevisedSeries:
    """Appends corrections with a higher revision number and returns the highest revision per key on read.

    Rewriting a day partition for every batch or late row would cost as much as the whole partition each time,
    whereas appending writes only the changed rows. Superseded rows are dropped when small folders are compacted,
    and a day is compacted into a single folder as soon as a batch writes to a later day without touching it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, zone: str) -> None:
        stored_schema = StructType.fromDDL(f"{schema}, revision long")
        self._names = stored_schema.names[:-1]
        self._table = DatedTable(spark, path, zone, _KEY).ensure(stored_schema)

    def revise(self, df: DataFrame, batch: Batch) -> None:
        """Append new and corrected rows as a new revision."""
        base_version = self._table.version()
        self._table.append(
            df.select(
                *self._names, F.lit(base_version.number).cast("long").alias("revision")
            ),
            batch,
        )
        folder_counts = Counter(self._table.version().partitions)
        updated_days = folder_counts - Counter(base_version.partitions)
        if days_to_compact := [
            day
            for day in folder_counts
            if folder_counts[day] > 1
            and day not in updated_days
            and day < max(updated_days, default="")
        ]:
            self.settle(days_to_compact)
        self._table.merge_small(reduce=self._current)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the latest revision of each row, optionally limited to the given local days."""
        return self._current(self._table.read(days)).select(*self._names)

    def settle(self, days: Sequence[date | str] | None = None) -> None:
        """Compact the given day partitions (all by default), keeping only the latest revision of each row."""
        base_version = self._table.version()
        self._table.replace(
            self._current(self._table.read(days, base_version)),
            days,
            based_on=base_version,
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            df, _KEY, ["revision", *(name for name in self._names if name not in _KEY)]
        )
