"""Shared fixtures for the text operator tests: a small corpus with edge-case rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_documents
from tests.support import make_arrow_table, read_rows


@pytest.fixture(scope="session")
def documents(data_root) -> list[dict]:
    """Return the smallest sample corpus plus the edge-case documents."""
    return read_rows(str(data_root / "sf0.001"), "documents") + edge_case_documents()


@pytest.fixture(scope="session")
def corpus(spark, documents, data_root, tmp_path_factory) -> str:
    """Write `documents` and the sample labels to a temporary directory, and return its path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(documents, StructType.fromDDL(DOCUMENTS_SCHEMA)),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(data_root / "sf0.001" / "labels.parquet"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
