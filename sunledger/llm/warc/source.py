"""The `warc` data source.

    read_warc(spark, folder, where="record_type = 'response' AND http_status = 200 AND media_type = 'text/html'")
    records.write.format("warc").mode("append").save(folder)

Reading. The path is a file or directory on any filesystem PyArrow supports. Its `.warc` and `.warc.gz` files are
packed into partitions of about `partitionBytes` (default 128 MB). Small files share a partition, and a large file
is split if its records are gzipped individually, as is usual. A record is read in three stages: WARC headers, HTTP
headers, and payload. Each predicate is evaluated at the earliest possible stage, and the rest of a record is
skipped once a predicate fails or all columns in the schema have been read. Missing headers are null.

Malformed input fails the job. With `onError=report` it produces a record of type `malformed` instead, and reading
resumes at the next verified record boundary. In a non-splittable file, the rest of the file is skipped.

`payload` is the raw body as transmitted. With `decodeBodies=true`, chunked bodies are reassembled and gzip or deflate
is decompressed; the payload is null if decoding fails or the result would exceed `maxBodyBytes` (default 256 MB).

Writing. Rows require `record_type` and may include the other header columns, extra `headers`, and a `payload`, which
is wrapped in an HTTP response if `http_status` is set. Options are `fileBytes` (default 256 MB) and `gzipLevel`
(default 4, or `none`). Files stay hidden until the job commits, so output from failed attempts is never read.
Existing archives are never overwritten: the save mode must be `append`.
"""

from __future__ import annotations

import base64
import hashlib
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sunledger.llm.warc.borders import find_next_boundary, align_to_record_boundaries
from sunledger.llm.warc.http import decode_body, parse_http_head
from sunledger.llm.warc.records import (
    ArchiveReader,
    MalformedArchiveError,
    encode_headers,
    encode_record,
)

# Maps column names to the WARC headers they hold.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_HTTP_COLUMNS = {
    "http_status": pa.int32(),
    "media_type": pa.string(),
    "http_headers": _HEADER_MAP_TYPE,
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, pa.string()),
    "content_length": pa.int64(),
    "file": pa.string(),
    "headers": _HEADER_MAP_TYPE,
    **_HTTP_COLUMNS,
    "payload": pa.binary(),
}

_BATCH_BYTES = 4 << 20
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    columns: Iterable[str] = COLUMNS,
    **options,
) -> DataFrame:
    """Read `columns` from the records matching `where`, pushing down predicates on header columns.

    Prefer this to `spark.read.format("warc")`. Spark 4.1 caches the filters last pushed into a loaded Python source
    and also applies them to other queries on the same DataFrame. The DataFrame returned here is safe to reuse.
    """
    register_warc(spark)
    schema = from_arrow_schema(pa.schema({name: COLUMNS[name] for name in columns}))
    options.setdefault(
        "partitionBytes",
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    records_df = spark.read.format("warc").schema(schema).options(**options).load(path)
    # The second filter is a pushdown barrier: Spark treats it as nondeterministic and pushes no later filter past it.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


class WarcSource(ds.DataSource):
    """Data source that exposes web archives as a table of records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(pa.schema(COLUMNS))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode append")
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A byte range of a file. A record belongs to the split in which it starts."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


@dataclass
class WarcPartition(ds.InputPartition):
    """The file splits read by one task."""

    pieces: list[FileSplit]


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The files written by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads the requested columns from records that match the pushed filters."""

    def __init__(self, options: Mapping[str, str], columns: list[str]) -> None:
        if unknown_columns := [name for name in columns if name not in COLUMNS]:
            raise ValueError(f"Archives have no column {unknown_columns[0]}")
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.report_errors = options.get("onError", "fail") == "report"
        self.decode_bodies = options.get("decodeBodies", "false").lower() == "true"
        self.max_body_bytes = int(options.get("maxBodyBytes", 256 << 20))
        self.schema = pa.schema({name: COLUMNS[name] for name in columns})
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [
            filter_ for filter_ in filters if _build_header_predicate(filter_)
        ]
        return [filter_ for filter_ in filters if not _build_header_predicate(filter_)]

    def partitions(self) -> list[WarcPartition]:
        """Pack splits into partitions in descending size order, so that the longest tasks start first."""
        splits = [
            split
            for file in _list_archives(self.path)
            for split in _pieces(file, self.partition_bytes)
        ]
        partitions, current_bytes = [WarcPartition([])], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if (
                partitions[-1].pieces
                and current_bytes + split.size > self.partition_bytes
            ):
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].pieces.append(split)
            current_bytes += split.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.path)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._read_piece(filesystem, split) for split in partition.pieces
        ):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _read_piece(
        self, filesystem: fs.FileSystem, split: FileSplit
    ) -> Iterator[dict]:
        with filesystem.open_input_file(split.path) as file:
            start, end = align_to_record_boundaries(file, split.start, split.end)
            while start < end:
                archive = ArchiveReader(file, start, end)
                try:
                    yield from self._records(archive, split.path)
                    return
                except MalformedArchiveError as error:
                    if not self.report_errors:
                        raise MalformedArchiveError(f"{split.path}: {error}") from error
                    row = {
                        "record_type": "malformed",
                        "file": split.path,
                        "headers": {"error": str(error)},
                    }
                if all(
                    _build_header_predicate(filter_)(row) for filter_ in self.filters
                ):
                    yield row
                start = find_next_boundary(file, archive.member_start + 1, end)

    def _records(self, archive: ArchiveReader, path: str) -> Iterator[dict]:
        warc_predicates = [
            _build_header_predicate(filter_)
            for filter_ in self.filters
            if _get_filter_column(filter_) not in _HTTP_COLUMNS
        ]
        http_predicates = [
            _build_header_predicate(filter_)
            for filter_ in self.filters
            if _get_filter_column(filter_) in _HTTP_COLUMNS
        ]
        needs_payload = "payload" in self.schema.names
        needs_http = (
            needs_payload
            or http_predicates
            or not _HTTP_COLUMNS.keys().isdisjoint(self.schema.names)
        )
        for headers in archive:
            row = {
                column: headers.get(name.lower())
                for column, name in HEADER_COLUMNS.items()
            }
            row.update(
                content_length=int(headers["content-length"]),
                file=path,
                headers=headers,
            )
            if not all(predicate(row) for predicate in warc_predicates):
                continue
            if needs_http and (row["content_type"] or "").lower().startswith(
                "application/http"
            ):
                row.update(zip(_HTTP_COLUMNS, parse_http_head(archive.block_head())))
            if all(predicate(row) for predicate in http_predicates):
                yield (
                    row | {"payload": self._payload(row, archive.block())}
                    if needs_payload
                    else row
                )

    def _payload(self, row: dict, body: bytes) -> bytes | None:
        return (
            decode_body(body, row.get("http_headers", {}), self.max_body_bytes)
            if self.decode_bodies
            else body
        )


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each task's rows to its own hidden staging files, which are renamed on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", 256 << 20))
        level = options.get("gzipLevel", "4")
        self.gzip_level = None if level == "none" else int(level)
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        message = WarcCommitMessage([])
        for first_record in records:
            message.paths.append(
                f"{uuid.uuid4().hex}.warc{'' if self.gzip_level is None else '.gz'}"
            )
            with filesystem.open_output_stream(
                f"{output_dir}/_{message.paths[-1]}", None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return message

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in _get_written_paths(messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete the staging files written by this job's tasks."""
        filesystem, output_dir = _resolve_filesystem(self.path)
        for name in _get_written_paths(messages):
            filesystem.delete_file(f"{output_dir}/_{name}")

    def _encode(self, row: dict) -> bytes:
        if row.get("record_type") is None:
            raise ValueError("Every record needs a record_type")
        block = row.get("payload") or b""
        values = {"record_id": f"<urn:uuid:{uuid.uuid4()}>", "date": self.date}
        if row["record_type"] in ("response", "resource") and not row.get(
            "payload_digest"
        ):
            values["payload_digest"] = (
                "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
            )
        if row.get("http_status") is not None:
            values["content_type"] = "application/http; msgtype=response"
            block = (
                encode_headers(
                    f"HTTP/1.1 {row['http_status']} ",
                    _drop_null_fields(row.get("http_headers")),
                )
                + block
            )
        values.update(
            {
                column: row[column]
                for column in HEADER_COLUMNS
                if row.get(column) is not None
            }
        )
        headers = {
            name: values[column]
            for column, name in HEADER_COLUMNS.items()
            if column in values
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        extra_headers = _drop_null_fields(row.get("headers"))
        headers.update(
            {
                name: value
                for name, value in extra_headers.items()
                if name.lower() not in reserved_names
            }
        )
        return encode_record(headers, block, self.gzip_level)


def _drop_null_fields(fields: list[tuple[str, str | None]] | None) -> dict[str, str]:
    return {name: value for name, value in fields or () if value is not None}


def _get_written_paths(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [
        name for message in messages if message is not None for name in message.paths
    ]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), str(
            Path(path.removeprefix("file:").removeprefix("//")).absolute()
        )
    return fs.FileSystem.from_uri(path.rstrip("/"))


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at `path` or all archives under it, skipping names with a leading dot or underscore."""
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not any(
            part.startswith(("_", "."))
            for part in file.path.removeprefix(root).split("/")
        )
    ]


def _pieces(file: fs.FileInfo, max_bytes: int) -> list[FileSplit]:
    num_splits = (
        -(-file.size // max_bytes) if file.size and file.path.endswith(".gz") else 1
    )
    return [
        FileSplit(file.path, *bounds)
        for bounds in pairwise(
            file.size * i // num_splits for i in range(num_splits + 1)
        )
    ]


def _get_filter_column(filter_: ds.Filter) -> str:
    return (
        _get_filter_column(filter_.child)
        if isinstance(filter_, ds.Not)
        else filter_.attribute[0]
    )


def _build_header_predicate(filter_: ds.Filter) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a predicate on header columns using SQL three-valued logic. Return None if unsupported."""
    if isinstance(filter_, ds.Not):
        child_predicate = _build_header_predicate(filter_.child)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column, *nested_fields = filter_.attribute
    if nested_fields or column in ("headers", "http_headers", "payload"):
        return None
    if isinstance(filter_, ds.IsNull | ds.IsNotNull):
        return lambda row: (row.get(column) is None) == isinstance(filter_, ds.IsNull)
    if isinstance(filter_, ds.EqualNullSafe):
        return lambda row: row.get(column) == filter_.value
    compare = _COMPARISONS.get(type(filter_))
    return compare and (
        lambda row: (
            None if row.get(column) is None else compare(row[column], filter_.value)
        )
    )
