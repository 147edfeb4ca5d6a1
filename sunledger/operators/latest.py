"""Select a single complete row per group.

These use aggregations rather than window functions, so each task partially aggregates its rows before
the shuffle and large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing `columns` in order and treating nulls as smallest."""
    if len(columns) == 1:
        return df.groupBy(*keys).agg(F.max(columns[0]).alias(columns[0]))
    return df.groupBy(*keys).agg(_max_struct(columns)).select(*keys, "_best.*")


def get_latest_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `time` and `columns` of the latest row per key, including nulls. Ties keep the greatest row."""
    return sorted_aggregate(df, keys, _max_struct(["time", *columns])).select(
        *keys, "_best.*"
    )


def deduplicate_by_time(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate a time series on key and time, keeping the greatest row when values conflict."""
    return get_max_row_per_key(df, [*keys, "time"], columns)


def latest_non_null(value: Column) -> Column:
    """Aggregate to the latest non-null `value`, breaking ties by the largest value."""
    return F.max(F.when(value.isNotNull(), F.struct("time", value.alias("value"))))[
        "value"
    ]


def sorted_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimized for struct aggregates, which Spark computes by sorting on the keys.

    With a hash as the first grouping key, most comparisons are between longs instead of strings. The hash
    is also shuffled, so this only pays off when groups have many rows.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def _max_struct(columns: Sequence[str]) -> Column:
    return F.expr(f"max(struct({', '.join(columns)})) AS _best")
