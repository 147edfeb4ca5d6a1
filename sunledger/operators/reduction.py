"""Incremental reduction of a growing table without rescanning files that were already processed."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import checkpoint_to_shared_folder


class IncrementalReduction:
    """Maintains the result of `reduce` over a stored table, updating it from newly added files.

    `reduce` selects rows, such as the latest per key, and must be safe to reapply to its own output plus new rows.
    """

    def __init__(self, reduce: Callable[[DataFrame], DataFrame]) -> None:
        self._reduce = reduce
        self._scope: Hashable = None
        self._files: set[str] = set()
        self._result: DataFrame

    def of(self, df: DataFrame, scope: Hashable = None) -> DataFrame:
        """Return `reduce(df)`, checkpointed. Recompute in full if a file was removed or `scope` changed.

        Args:
            df: The current table, optionally filtered.
            scope: Cache key for that filter. For a given scope, the filter must always select the same rows of a file.
        """
        files = set(df.inputFiles())
        if self._files and self._files <= files and scope == self._scope:
            # Every write uses unique file names, and Spark only opens the files that match this filter.
            new_file_names = sorted(
                {file.rpartition("/")[2] for file in files - self._files}
            )
            new_rows_df = df.filter(F.col("_metadata.file_name").isin(new_file_names))
            df = new_rows_df.select(*self._result.columns).union(self._result)
        self._result = checkpoint_to_shared_folder(self._reduce(df))
        self._scope, self._files = scope, files
        return self._result
