"""Tests for the helpers shared by the corpus operators."""

import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.llm.common import frames
from sunledger.llm.common.texts import (
    BATCH_SETTING,
    TokenizedTexts,
    build_byte_mask,
    apply_text_udf,
)
from tests.support import collect_sorted_values


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\n’ ", max_size=12), max_size=6))
def test_tokenization_matches_regex(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts])[1:],
        build_byte_mask(rb"\S"),
        split_at_wide_marks=True,
    )
    tokens = tokenized.spellings.take(tokenized.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(tokenized.word_bounds)] == [
        re.findall("[abé😀]+", text) for text in texts
    ]


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["salted", "broadcast"])
def test_skew_aware_join_distributes_hot_key(spark, conf, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 1200, numPartitions=4).selectExpr(
        "id", "if(id < 900, 0, nullif(id, 1000)) AS key"
    )
    lookup_df = (
        skewed_df.filter("id < 1100")
        .groupBy("key")
        .agg(F.count("*").alias("uses"), F.max("id").alias("last"))
    )
    joined_df = frames.skew_aware_left_join(
        skewed_df, lookup_df, "key", F.col("id")
    ).withColumn("task", F.spark_partition_id())
    expected = [
        (n, 899 if n < 900 else n if n < 1100 and n != 1000 else None)
        for n in range(1200)
    ]
    assert collect_sorted_values(joined_df, "id", "last") == expected
    assert max(collect_sorted_values(joined_df.groupBy("task").count(), "count")) < 450


def test_content_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", None), (None, None)],
        "one string, other string",
    )
    assert df.select(frames.content_hash("one", "other")).distinct().count() == 3


def test_prefix_sum_accumulates_across_range_partitions(spark, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    prefix_sum_df = frames.with_exclusive_prefix_sum(
        spark.range(500).selectExpr("id", "id % 7 AS n"), ["id"], "n", "before"
    )
    assert collect_sorted_values(prefix_sum_df, "id", "before") == list(
        enumerate(accumulate((n % 7 for n in range(499)), initial=0))
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_values(
            frames.bounded_sample(spark.range(0, 9000, 1, n), 50, "id"), "id"
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 50 and max(first) > 4500


def test_text_udf_defaults_to_small_batches_unless_configured(spark, conf):
    conf(BATCH_SETTING, "32m")
    apply_text_udf(pc.binary_length, pa.int32())
    assert spark.conf.get(BATCH_SETTING) == "32m"
    spark.conf.unset(BATCH_SETTING)
    length_col = apply_text_udf(pc.binary_length, pa.int32()).alias("length")
    max_batch_bytes = int(spark.conf.get(BATCH_SETTING))
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        f"repeat('x', int(id) * {max_batch_bytes}) AS text"
    )
    assert max_batch_bytes <= 8 << 20 and collect_sorted_values(
        texts_df.select(length_col), "length"
    ) == [0, max_batch_bytes, 2 * max_batch_bytes]
