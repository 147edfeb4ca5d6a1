"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, redact PII, resample the sources to their target
weights, and pack the result. Each stage's output is written to the shared folder and read back, so losing an
executor recomputes at most part of one stage. All stages but the last return the columns of `documents`.

Every stage treats null text as empty, does not truncate long text, accepts null ids and sources, and returns empty
output for empty input. Exact duplicates are removed during near-deduplication, which keeps the lowest id. Extra
columns, regardless of name, are passed through until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import queries
from sunledger.llm.common.frames import stage_to_parquet
from sunledger.llm.dedup.simhash import drop_near_duplicates
from sunledger.llm.mixing import mix_sources
from sunledger.llm.pii.tagger import redact_personal_data
from sunledger.llm.toxicity.classifier import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs, queries.build_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original id."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_copies=queries.MAX_COPIES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces that pack into full-length sequences."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
