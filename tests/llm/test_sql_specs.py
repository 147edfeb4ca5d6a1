"""Test that each corpus report expressible in SQL matches its SQL spec. The added rows are synthetic."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.llm import queries
from sunledger.sql_specs import load_sql_spec
from tests.llm.corpus import edge_case_documents
from tests.support import assert_matches_sql

EDGE_CASE_VECTORS = [
    None,
    [0.0] * 64,
    [math.nan] * 64,
    [1.0] * 63 + [None],
    [1.0] * 64,
    [2.0] * 63 + [0.0],
]
EDGE_CASE_ROWS = {
    "documents": edge_case_documents(),
    "embeddings": [
        {"vec_id": 9000 + n, "embedding": vector, "label": 1}
        for n, vector in enumerate(EDGE_CASE_VECTORS)
    ]
    * 2,
    "pages": [
        {"page_id": 9000 + n, "html": html}
        for n, html in enumerate([None, "", "é😀", "é😀", "é😀"])
    ]
    * 2,
}


@pytest.mark.parametrize(
    ("report", "table"),
    [
        ("embedding_near_duplicates", "embeddings"),
        ("warc_round_trip", "pages"),
        ("repeated_passages", "documents"),
    ],
)
def test_report_matches_sql_spec(spark, sample, tmp_path, report, table):
    sample_table = pq.read_table(f"{sample}/{table}.parquet")
    input_table = pa.concat_tables(
        [
            sample_table,
            pa.Table.from_pylist([*EDGE_CASE_ROWS[table], {}], sample_table.schema),
        ]
    )
    pq.write_table(input_table, tmp_path / f"{table}.parquet")
    db = duckdb.connect()
    db.register(table, input_table)
    assert_matches_sql(
        getattr(queries, report)(spark, str(tmp_path)), db, load_sql_spec(report)
    )
