"""Tests for WARC round trips, filter pushdown and third-party files. All pages and corrupted bytes are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds

from sunledger.llm import queries
from sunledger.llm.warc.pages import archive_pages, read_pages
from sunledger.llm.warc.records import (
    MalformedArchiveError,
    encode_headers,
    encode_record,
)
from sunledger.llm.warc.source import (
    COLUMNS,
    WarcReader,
    WarcWriter,
    read_warc,
    register_warc,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_rows, collect_sorted_values

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADER = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
BLOCKS = [
    b"",
    b"short",
    FAKE_RECORD_HEADER,
    Random(0).randbytes(100_000),
    b"z" * 3_000_000,
]


def make_encoded_records(level=4):
    record_types = ("resource", "metadata")
    return [
        encode_record({"WARC-Type": record_type}, block, level)
        for block in BLOCKS
        for record_type in record_types
    ]


def random_payloads(count):
    rng = Random(count)
    return [rng.randbytes(rng.randrange(4000)) for _ in range(count)]


def resource(block, level=4):
    return encode_record({"WARC-Type": "resource"}, block, level)


def response(body, headers, status=200, level=4):
    block = encode_headers(f"HTTP/1.1 {status} ", headers) + body
    return encode_record(
        {"WARC-Type": "response", "Content-Type": "application/http"}, block, level
    )


def read(path, *filters, columns=tuple(COLUMNS), **options):
    reader = WarcReader({"path": str(path), **options}, list(columns))
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def get_spark_filter_columns(df):
    filters = re.findall(
        "Filter .*", df._jdf.queryExecution().executedPlan().toString()
    )
    return set(re.findall(r"(\w+)#", " ".join(filters)))


def test_round_trip_report_covers_every_page(spark, sample, tmp_path):
    pages = read_rows(sample, "pages")
    htmls = [
        None,
        "",
        pages[0]["html"],
        "é\0😀\r\n\r\nWARC/1.1\r\n",
        "<p>" * 700_000,
        *["hot"] * 120,
    ]
    pages += [
        {"page_id": 1000 + n, "url": "http://a.example/\r\nWARC-Type: x", "html": h}
        for n, h in enumerate(htmls)
    ]
    pages += [pages[0], pages[1], {"page_id": None, "url": None, "html": "hot"}]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        canonical_id = max(
            other["page_id"] or 0
            for other in pages
            if (other["html"] or "") == (page["html"] or "")
        )
        record_type, refers_to = (
            ("response", None)
            if page["page_id"] == canonical_id
            else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = {
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "record_type": record_type,
        }
        expected.append(
            {"page_id": page["page_id"], **record_fields, "refers_to": refers_to}
        )
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_revisit_records_reference_response_and_omit_payload(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate(["<b>shared</b>", "<b>shared</b>", "é", "é"])
    ]
    archive_pages(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        f"file://{tmp_path}/a b",
        min_shared_bytes=3,
    )
    actual = collect_sorted_values(
        read_pages(spark, f"{tmp_path}/a b"), "page_id", "refers_to", "payload"
    )
    assert actual == [
        (0, 1, None),
        (1, None, b"<b>shared</b>"),
        (2, None, "é".encode()),
        (3, None, "é".encode()),
    ]
    by_url = {row["target_uri"][-1]: row for row in read(tmp_path)}
    assert (
        by_url["0"]["refers_to"] == by_url["1"]["record_id"] != by_url["0"]["record_id"]
    )
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")
        ).count(b"<b>shared")
        == 1
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/archives")
    assert read_pages(spark, f"{tmp_path}/archives").collect() == []


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    register_warc(spark)
    rows = [
        ("response", "https://a.example/x", b"12345"),
        ("request", "http://b.example/y", b""),
    ]
    rows.append(("metadata", None, b"1"))
    source_df = spark.createDataFrame(
        rows, "record_type string, target_uri string, payload binary"
    ).coalesce(1)
    source_df.write.format("warc").mode("append").save(str(tmp_path))
    for condition in (
        "record_type IN ('request', 'metadata') AND NOT target_uri LIKE 'https%'",
        "content_length > 0 AND NOT target_uri <=> 'https://a.example/x' AND length(payload) = 1",
    ):
        actual_df = spark.read.format("warc").load(str(tmp_path)).filter(condition)
        expected_df = source_df.selectExpr(
            "*", "length(payload) AS content_length"
        ).filter(condition)
        assert (
            collect_sorted_values(actual_df, "record_type")
            == collect_sorted_values(expected_df, "record_type")
            != []
        )
        assert get_spark_filter_columns(actual_df) <= {"payload"}
    with pytest.raises(Exception, match="never overwritten"):
        source_df.write.format("warc").mode("overwrite").save(str(tmp_path))


def test_loaded_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(make_encoded_records()[:5]))
    records_df = read_warc(
        spark, str(tmp_path), "content_length > 0", ["record_type", "content_length"]
    )
    resources_df, metadata_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("resource", "metadata")
    )
    assert [
        df.count()
        for df in (
            resources_df,
            metadata_df,
            records_df,
            resources_df.union(metadata_df),
        )
    ] == [2, 1, 3, 3]
    assert get_spark_filter_columns(resources_df) == {"record_type"}


@pytest.mark.parametrize(
    "layout", ["skip lengths", "plain", "member per record", "one member"]
)
def test_all_layouts_support_full_filtered_and_projected_reads(tmp_path, layout):
    chunks_by_layout = {
        "skip lengths": make_encoded_records(),
        "plain": make_encoded_records(None),
        "member per record": map(gzip.compress, make_encoded_records(None)),
        "one member": [gzip.compress(b"".join(make_encoded_records(None)))],
    }
    (tmp_path / "a.warc.gz").write_bytes(b"".join(chunks_by_layout[layout]))
    assert [row["payload"] for row in read(tmp_path)] == [
        block for block in BLOCKS for _ in range(2)
    ]
    assert [
        row["payload"]
        for row in read(tmp_path, ds.EqualTo(("record_type",), "resource"))
    ] == BLOCKS
    assert [
        row["content_length"] for row in read(tmp_path, columns=["content_length"])
    ][::2] == list(map(len, BLOCKS))


@pytest.mark.parametrize("partition_bytes", [7_001, 50_000, 300_000])
@pytest.mark.parametrize(
    "layout", ["skip lengths", "stored members", "plain", "one member"]
)
def test_split_reads_return_each_record_once_and_ignore_nested_archives(
    tmp_path, layout, partition_bytes
):
    blocks = random_payloads(150)
    nested_records = [resource(block) for block in random_payloads(90)]
    blocks[40], blocks[80], blocks[-1] = (
        b"".join(nested_records),
        nested_records[0],
        b"".join(nested_records[:9]),
    )
    uncompressed = [resource(block, None) for block in blocks]
    chunks_by_layout = {
        "skip lengths": map(resource, blocks),
        "stored members": (gzip.compress(record, 0) for record in uncompressed),
        "plain": uncompressed,
        "one member": [gzip.compress(b"".join(uncompressed))],
    }
    (tmp_path / "a.warc.gz").write_bytes(b"".join(chunks_by_layout[layout]))
    assert sorted(
        row["payload"] for row in read(tmp_path, partitionBytes=partition_bytes)
    ) == sorted(blocks)
    assert len(
        read(tmp_path, columns=["record_type"], partitionBytes=partition_bytes)
    ) == len(blocks)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(resource, random_payloads(300))))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    partition_ids_df = read_warc(
        spark, str(tmp_path), partitionBytes=200_000
    ).selectExpr("spark_partition_id() AS task")
    counts = collect_sorted_values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(counts) == 300 and max(counts) < 100


@pytest.mark.parametrize("partition_bytes", [20_000, 1 << 30])
def test_report_mode_continues_after_malformed_record(tmp_path, partition_bytes):
    blocks = random_payloads(200)
    members = list(map(resource, blocks))
    for corrupt_index in (130, 60):
        members[corrupt_index] = (
            members[corrupt_index][:24] + b"\xff" * 9 + members[corrupt_index][33:]
        )
        del blocks[corrupt_index]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    rows = read(tmp_path, onError="report", partitionBytes=partition_bytes)
    assert sorted(
        row["payload"] for row in rows if row["record_type"] == "resource"
    ) == sorted(blocks)
    assert sum(row["record_type"] == "malformed" for row in rows) == 2


def test_filtered_or_pruned_payloads_are_not_decoded(tmp_path):
    members = make_encoded_records()
    members[7] = members[7][:50_000] + bytes(100) + members[7][50_100:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert len(read(tmp_path, ds.Not(ds.In(("record_type",), ("metadata",))))) == 5
    assert len(read(tmp_path, columns=["record_type"])) == 10
    with pytest.raises(MalformedArchiveError, match="broken gzip"):
        read(tmp_path)


def test_status_and_media_type_filters_apply_before_payload_is_read(spark, tmp_path):
    html_headers = {"Content-Type": "Text/HTML; charset=utf-8"}
    image_headers = {"Content-Type": "image/png"}
    excluded = [
        response(BLOCKS[3], html_headers, 404),
        response(BLOCKS[3], image_headers),
    ]
    corrupted = [member[:50_000] + bytes(100) + member[50_100:] for member in excluded]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [*corrupted, response(b"<p>", html_headers), *make_encoded_records()[:4]]
        )
    )
    filtered_df = read_warc(
        spark, str(tmp_path), "http_status = 200 AND NOT media_type LIKE 'image/%'"
    )
    assert collect_sorted_values(filtered_df, "media_type", "payload") == [
        ("text/html", b"<p>")
    ] and not get_spark_filter_columns(filtered_df)
    assert [row["http_status"] for row in read(tmp_path, columns=["http_status"])] == [
        404,
        200,
        200,
        *[None] * 4,
    ]


@pytest.mark.parametrize("level", [None, 4])
def test_http_headers_of_any_length_are_parsed_within_record_boundary(tmp_path, level):
    sizes = [*range(600, 800), 1400, 50_000]
    members = [
        response(FAKE_RECORD_HEADER * 40, {"Note": "n" * size}, level=level)
        for size in sizes
    ]
    unterminated = encode_record(
        {"Content-Type": "application/http"}, b"HTTP/1.1 204 \r\nNote: n", level
    )
    (tmp_path / "a.warc").write_bytes(b"".join([unterminated, *members]))
    assert [row["payload"] for row in read(tmp_path)] == [
        b"",
        *[FAKE_RECORD_HEADER * 40] * len(sizes),
    ]
    assert [
        len(dict(row["http_headers"])["note"])
        for row in read(tmp_path, columns=["http_headers"])
    ] == [1, *sizes]


def test_http_bodies_are_decoded_only_when_enabled(tmp_path):
    def encode_chunked(body):
        return b"3;note=x\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    page = b"<p>\r\n0\r\n" * 20
    cases = [
        (page, "identity", "", page),
        (encode_chunked(page), "", "Chunked", page),
        (encode_chunked(gzip.compress(page)), "gzip", "chunked", page),
        (zlib.compress(page), "deflate", "", page),
        (zlib.compress(page, wbits=-15), "deflate", "", page),
        (b"", "gzip", "chunked", b""),
        (encode_chunked(page)[:-9], "", "chunked", None),
        (gzip.compress(page)[:-9], "gzip", "", None),
        (gzip.compress(bytes(1001)), "gzip", "", None),
        (page, "unheard-of", "", None),
    ]
    members = [
        response(body, dict(zip(["Content-Encoding", "Transfer-Encoding"], encodings)))
        for body, *encodings, _ in cases
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert [row["payload"] for row in read(tmp_path)] == [
        raw_body for raw_body, *_ in cases
    ]
    decoded = read(tmp_path, decodeBodies="true", maxBodyBytes="1000")
    assert [row["payload"] for row in decoded] == [expected for *_, expected in cases]


@pytest.mark.parametrize("level", [None, 4])
def test_truncated_file_raises_or_is_reported_as_malformed(tmp_path, level):
    (tmp_path / "a.warc").write_bytes(b"".join(make_encoded_records(level)[:7])[:-5000])
    with pytest.raises(MalformedArchiveError, match="cut off"):
        read(tmp_path, columns=["record_type"])
    assert [row["record_type"] for row in read(tmp_path, onError="report")][5:] == [
        "metadata",
        "malformed",
    ]


def test_parses_folded_and_repeated_headers_from_third_party_writers(tmp_path):
    message = b"HTTP/1.0 404 Not Found\nSet-Cookie: a\nset-cookie: b\n\ngone"
    header = f"WARC/1.0\r\nwarc-type: response\r\nNote: one\r\n two\r\nContent-Length: {len(message)}\r\n"
    (tmp_path / "a.warc").write_bytes(
        f"{header}Content-Type: application/http\r\n\r\n".encode()
        + message
        + b"\r\n\r\n"
    )
    (row,) = read(tmp_path / "a.warc")
    assert (row["record_type"], dict(row["headers"])["note"], row["http_status"]) == (
        "response",
        "one two",
        404,
    )
    assert (row["http_headers"], row["payload"]) == ([("set-cookie", "a, b")], b"gone")


def test_files_roll_over_and_only_committed_attempts_are_read(tmp_path):
    writer = WarcWriter(
        {"path": str(tmp_path), "fileBytes": "2000", "gzipLevel": "none"}
    )
    batch = pa.record_batch(
        {"record_type": ["resource"] * 8, "payload": [bytes(900)] * 8}
    )
    _orphaned, aborted, committed = (writer.write(iter([batch])) for _ in range(3))
    writer.abort([aborted, None])
    assert read(tmp_path) == []
    writer.commit([committed])
    partitions = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "5000"}, ["file"]
    ).partitions()
    assert [len(partition.pieces) for partition in partitions] == [2, 2] and len(
        read(tmp_path)
    ) == 8
    assert {
        Path(split.path).name for partition in partitions for split in partition.pieces
    } == set(committed.paths)
