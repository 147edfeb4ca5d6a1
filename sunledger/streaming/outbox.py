"""Outbox for publishing the collector's rows to downstream streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.files import Folder
from sunledger.sources.table import Batch


class Outbox:
    """A folder to which each batch is published atomically and exactly once, for use as a file stream source.

    A stored table cannot be used as the source because the stream would read its compacted files as new rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._folder = Folder(spark, root)
        self._name = name
        self._folder.make(name)

    def put(self, df: DataFrame, batch: Batch) -> None:
        """Publish a batch's rows, unless the batch has already been published."""
        target_path = f"{self._name}/{batch.writer}-{batch.number}"
        if not self._folder.exists(target_path):
            staging_path = f"_pending/{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder.path}/{staging_path}")
            if not self._folder.rename(staging_path, target_path):
                raise OSError(f"Could not deliver {self._folder.path}/{target_path}")
