"""Archive web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common.frames import skew_aware_left_join
from sunledger.llm.warc.source import read_warc, register_warc
from sunledger.session import checkpoint_to_shared_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension headers for a page's id, and for the id of the original page whose payload it duplicates.
_PAGE_ID = "Page-ID"
_ORIGINAL_ID = "Refers-To-Page-ID"


def archive_pages(pages: DataFrame, output_dir: str, min_shared_bytes: int = 0) -> None:
    """Append one WARC record per `(page_id, url, html)` row to `output_dir`, which all executors must share.

    Among identical payloads of at least `min_shared_bytes`, the page with the largest id is written as a `response`.
    The others become `revisit` records that refer to it and keep only their HTTP headers. Smaller payloads are always
    written as responses.

    Null html becomes an empty payload, and a null url becomes `about:blank`. A null id ranks lowest, and rows that tie
    for the largest id are all responses. Other columns are ignored. Empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # WARC payload digests use SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256 instead.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates_df = (
        payloads_df.filter(F.length("payload") >= min_shared_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("uses"))
        .filter("uses > 1 AND original_id IS NOT NULL")
    )
    is_revisit = F.expr("original_id IS NOT NULL AND NOT page_id <=> original_id")
    records_df = skew_aware_left_join(
        payloads_df,
        checkpoint_to_shared_folder(duplicates_df),
        "content",
        F.col("page_id"),
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("original_id")).alias("refers_to"),
        _fields(
            {
                _PAGE_ID: F.col("page_id"),
                _ORIGINAL_ID: F.when(is_revisit, F.col("original_id")),
                "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            }
        ).alias("headers"),
        F.lit(200).alias("http_status"),
        _fields(
            {
                "Content-Type": F.lit("text/html; charset=utf-8"),
                "Content-Length": F.length("payload"),
            }
        ).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records_df.write.format("warc").mode("append").save(output_dir)


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read pages written by `archive_pages` as `page_id`, `url`, `record_type`, `payload_bytes` and `payload_digest`.

    Responses also include their `payload`, and revisits include the original response's page id as `refers_to`.
    """
    return read_warc(
        spark, input_dir, where=F.col("record_type").isin("response", "revisit")
    ).select(
        F.col("headers")[_PAGE_ID.lower()].cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(F.col("record_type") == "response", F.col("payload")).alias("payload"),
        F.col("headers")[_ORIGINAL_ID.lower()].cast("long").alias("refers_to"),
    )


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest as 32 uppercase Base32 characters (RFC 4648), the format used in WARC files."""
    hex_groups = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32hex = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base32hex,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a record id from the page id and content hash, so a revisit can reference its response without a join."""
    digest = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), F.hex("content"))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _fields(headers: dict[str, Column]) -> Column:
    return F.create_map(
        *(
            col
            for name, value in headers.items()
            for col in (F.lit(name), value.cast("string"))
        )
    )
