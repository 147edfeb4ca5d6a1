"""Helpers for building rows and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from sunledger.sources import schemas
from sunledger.sources.table import Table
from sunledger.sql_specs import load_sql_spec
from tests.brute_force import IngestOutcome


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def reading(
    time: datetime | str, site: str = "Home", inverter: str = "A", **values
) -> dict:
    """Build a reading row for a successful poll, with only the given measurements set."""
    identity = {
        "site_name": site,
        "source_type": "deye",
        "inverter_name": inverter,
        "inverter_sn": "S1",
    }
    return {
        "time": utc(time) if isinstance(time, str) else time,
        **identity,
        "poll_success": True,
        **values,
    }


def site(name: str = "Home", **values) -> dict:
    """Build a row for an enabled Modbus site with one inverter on dongle 1."""
    audit_fields = {
        "id": 1,
        "created_at": utc("2024-01-01"),
        "updated_at": utc("2024-01-01"),
    }
    inverters = [{"name": "A", "dongle_serial": 1, "inverter_sn": "S1"}]
    site_fields = {
        "site_name": name,
        "display_name": name,
        "source_type": "deye",
        "enabled": True,
        "inverters": inverters,
    }
    return {**audit_fields, **site_fields, **values}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows. Missing columns are null, and decimal columns accept ints and floats."""
    decimal_columns = {
        column.name for column in schema if isinstance(column.dataType, DecimalType)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each named input table as Parquet under `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.SCHEMAS_BY_NAME[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_landing_file(landing_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file of rows to `<landing_dir>/<name>`."""
    table_dir = landing_dir / name
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(rows, schemas.SCHEMAS_BY_NAME[name]), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect a result as a list of dicts, with timestamps as timezone-aware datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        result.to_pylist()
        if isinstance(result, pa.Table)
        else [dict(row) for row in result]
    )


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return [row if len(columns) > 1 else row[0] for row in sorted(rows, key=_sort_key)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name in schemas.SCHEMAS_BY_NAME:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            db.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return db


def expected_outcome(data_dir: str, **options) -> IngestOutcome:
    """Compute the expected result of ingesting the landing records in `data_dir`."""
    discovered_inverters = collect_rows(
        connect_duckdb(data_dir)
        .sql(load_sql_spec("cloud_inverter_discovery"))
        .to_arrow_table()
    )
    tables = {
        name: read_rows(data_dir, name)
        for name in ("sites", "register_map", *schemas.LANDING_TABLES)
    }
    return IngestOutcome(tables, discovered_inverters, **options)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    float_columns = {
        name
        for row in actual_rows + expected_rows
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_sort_key(row: dict) -> tuple:
        return _sort_key(
            [
                row[name]
                for name in sorted(row, key=lambda name: (name in float_columns, name))
            ]
        )

    for row, expected_row in zip(
        sorted(actual_rows, key=row_sort_key), sorted(expected_rows, key=row_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_equal(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, db: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `sql`."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = db.sql(sql)
    actual_relation = db.from_arrow(actual_table)
    assert list(zip(actual_relation.columns, actual_relation.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert_same_rows(actual_table, expected.to_arrow_table())


@contextmanager
def failing_publish(table_name: str) -> Iterator[None]:
    """Inject a failure when rows are published to `table_name`, and assert that the block raises it."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, schema, added, *args) -> None:
        if table.path.endswith(f"/{table_name}") and added:
            raise OSError("stopped for the test")
        original_publish(table, schema, added, *args)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the sorted output row counts of its scans. Reused results do not count as scans."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith("Scan"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return sorted(row_counts)


def _is_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        (1, tuple(map(_sort_key, value)))
        if isinstance(value, (list, tuple))
        else (1, value)
    )
