"""Skew-tolerant DataFrame utilities. None of them runs Python code on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.session import checkpoint_to_shared_folder, new_scratch_path

# Maximum size of a lookup table to broadcast, measured from its rows.
BROADCAST_BYTES = 8 << 20
# Each salted group is much smaller than a partition, so several hashing to the same partition adds little skew.
_SALTS_PER_SHARE = 16


def content_hash(*columns: Column | str) -> Column:
    """Return a null-safe 128-bit hash of the given columns."""
    cols = [F.col(column) if isinstance(column, str) else column for column in columns]
    hash_inputs = [*cols, *(col.isNull() for col in cols)]
    return F.struct(
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
    )


def skew_aware_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Left-join `rows` to `lookup_df`, which has one row per `key` and that key's row count in its `uses` column.

    The lookup table is broadcast if its measured size is small enough. Otherwise, keys with more rows than an
    average partition are salted with the hash of `salt_source`. There are fewer such hot keys than partitions, so
    they can always be broadcast. `lookup_df` is read several times and should be checkpointed.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    lookup_bytes, total_rows = lookup_df.agg(F.sum(row_bytes), F.sum("uses")).first()
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df.drop("uses")), key, "left")

    skew_ratio = (
        F.col("uses")
        / total_rows
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_salts = F.when(skew_ratio > 1, F.ceil(_SALTS_PER_SHARE * skew_ratio)).otherwise(
        1
    )
    hot_keys_df = F.broadcast(
        lookup_df.select(key, num_salts.alias("_lanes")).filter("_lanes > 1")
    )
    salt = F.pmod(F.xxhash64(salt_source), F.coalesce("_lanes", F.lit(1)))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.drop("uses"), [key, "_salt"], "left").drop(
        "_lanes", "_salt"
    )


def deterministic_uniform(seed: str, *id_cols: str) -> Column:
    """Return a uniform value in [0, 1) derived from `id_cols`. Different seeds give independent values."""
    return F.pmod(F.xxhash64(F.lit(seed), *id_cols), F.lit(1 << 53)) / (1 << 53)


def bounded_sample(rows: DataFrame, limit: int, *id_cols: str) -> DataFrame:
    """Return a reproducible sample for model fitting: up to `limit` rows with the lowest hashes of `id_cols`.

    Rows are pre-filtered so that the task applying the limit receives little more than the final sample.
    """
    random_value = deterministic_uniform("sample", *id_cols)
    fraction = (1.1 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(random_value < fraction)
        .orderBy(random_value, *id_cols)
        .limit(limit)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add column `name`, the sum of `value_col` over all preceding rows. `order_by` must not have ties.

    The rows are range-partitioned, then checkpointed because the partition boundaries come from sampling. Only one
    total per partition is gathered and broadcast.
    """
    ranged_df = checkpoint_to_shared_folder(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_offset = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    totals_df = ranged_df.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets_df = F.broadcast(totals_df.select("_range", partition_offset.alias(name)))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col(name) + F.sum(value_col).over(running_window) - F.col(value_col)
    return (
        ranged_df.join(offsets_df, "_range").withColumn(name, prefix_sum).drop("_range")
    )


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder. Suited to wide tables that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
