"""Test that a replay writes its history in files small enough for a single task."""

from pathlib import Path

import pyarrow.parquet as pq

from sunledger.streaming.replay import replay


def test_large_input_partition_is_split_into_small_files_without_data_loss(spark):
    ids_by_file = {}

    def attach(landing_dir, _size):
        def start():
            ids_by_file.update(
                {
                    file: pq.read_table(file)["id"].to_pylist()
                    for file in Path(landing_dir).rglob("*.parquet")
                }
            )
            return []

        return start

    replay(
        {
            "rows": spark.range(450_000, numPartitions=1).selectExpr(
                "id", "timestamp_seconds(id % 999) time"
            )
        },
        attach,
    )
    assert sorted(row_id for ids in ids_by_file.values() for row_id in ids) == list(
        range(450_000)
    )
    assert max(map(len, ids_by_file.values())) <= 100_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
