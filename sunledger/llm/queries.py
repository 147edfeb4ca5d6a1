"""Report queries that run the corpus operators on a data folder with production parameters.

Each query takes a Spark session and a folder with the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
When an operator outputs texts, token ids or payloads, the report returns their sizes and digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.dedup.grid_order import find_embedding_duplicates
from sunledger.llm.dedup.repeats import remove_duplicate_substrings
from sunledger.llm.dedup.simhash import simhash_components
from sunledger.llm.licenses import COMMON_NOTICES, scan_licenses
from sunledger.llm.mixing import plan_mix
from sunledger.llm.packing.curve import pack_documents
from sunledger.llm.pii.patterns import PATTERN_KINDS
from sunledger.llm.pii.tagger import find_personal_data
from sunledger.llm.search.index import build_index
from sunledger.llm.search.neighbours import find_nearest_neighbours
from sunledger.llm.toxicity.classifier import ToxicityModel, train_toxicity_model
from sunledger.llm.warc.pages import archive_pages, read_pages, sha1_base32
from sunledger.session import new_scratch_path

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings within each label that are connected by a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.93
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder, read them back and summarize each page's record."""
    archive_path = new_scratch_path(spark, "warc")
    archive_pages(
        read_corpus_table(spark, folder, "pages"), archive_path, min_shared_bytes=0
    )
    return read_pages(spark, archive_path).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return build_packed_pieces(read_corpus_table(spark, folder, "documents")).drop(
        "ids"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license notices. Base notices are exact matches for the four most common licenses.

    `score` is the fraction of the best-matching notice's characters that needed no edit, or 0 if there is no notice.
    """
    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(common_phrases),
    )
    scores = F.transform(
        "notices", lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )

    def format_labels(column_name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{column_name}.label")), ",")

    scanned_df = scan_licenses(
        read_corpus_table(spark, folder, "documents")
    ).withColumn("base", base_notices)
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 50-byte substrings against earlier documents."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base (regex-detected) spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the third of the data held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    scored_df = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        build_toxicity_model(docs, folder).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix of the same size as the corpus."""
    plan_df = plan_mix(
        read_corpus_table(spark, folder, "documents"),
        SOURCE_WEIGHTS,
        max_copies=MAX_COPIES,
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of its near-duplicate component."""
    components_df = simhash_components(
        read_corpus_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on `docs` and the folder's labels, excluding the held-out set."""
    return train_toxicity_model(
        docs,
        read_corpus_table(docs.sparkSession, folder, "labels").filter(~_is_held_out()),
    )


def build_packed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack `docs` with the production tokenizer, by default from `$TOKENIZER_DIR`, and add each piece's checksum."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces_df = pack_documents(
        docs, tokenizer_path, END_ID, SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def _is_held_out() -> Column:
    return F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
