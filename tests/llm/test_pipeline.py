"""Test each stage of the corpus pipeline. The injected insults and addresses are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_documents, random_text
from tests.support import read_rows, collect_rows

TOXIC, ORIGINAL, COPY, PERSONAL = range(30_000, 30_004)


@pytest.fixture(scope="module")
def passed(spark, sample, tmp_path_factory):
    """Run the pipeline and return the input rows of each stage, followed by the final output rows."""
    rng = Random(2)
    data_dir = tmp_path_factory.mktemp("pipeline")
    text = random_text(rng, 3000)
    injected_texts = [
        f"{random_text(rng, 60)} worthless idiot moron",
        text,
        f"{text} more",
        "write to kim@mail.example.com now",
    ]
    rows = read_rows(sample, "documents") + edge_case_documents()
    rows += [
        {"doc_id": TOXIC + i, "text": injected_text, "source": "odd"}
        for i, injected_text in enumerate(injected_texts)
    ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMNS, "extra") for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/labels.parquet"), data_dir / "labels.parquet"
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, data_path: stage_inputs.append(
            collect_rows(docs_df)
        ) or stage(session, docs_df, data_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = collect_rows(corpus_pipeline.run(spark, str(data_dir)))
    return [*stage_inputs, result]


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_stages_except_last_preserve_columns(passed):
    assert {tuple(rows[0]) for rows in passed[:-1]} == {
        ("doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS)
    }
    assert {row[name] for row in passed[4] for name in CONFLICTING_COLUMNS} == {"extra"}


def test_drops_toxic_documents_and_keeps_clean_ones(passed, sample):
    dropped_ids = count_doc_ids(passed[0]) - count_doc_ids(passed[1])
    clean_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["toxic"] == 0
    }
    assert (
        TOXIC in dropped_ids
        and len(clean_ids & set(dropped_ids)) <= len(clean_ids) // 50
    )


def test_deduplication_keeps_one_document_per_group(passed):
    assert ORIGINAL in count_doc_ids(passed[2]) and COPY in count_doc_ids(
        passed[1]
    ) - count_doc_ids(passed[2])
    assert len({row["text"] or "" for row in passed[2]}) == len(passed[2])


def test_redacts_pii_without_dropping_documents(passed):
    (row,) = (row for row in passed[3] if row["doc_id"] == PERSONAL)
    assert (row["text"], row["n_chars"]) == (
        "write to [EMAIL] now",
        20,
    ) and count_doc_ids(passed[3]) == count_doc_ids(passed[2])


def test_mixing_resamples_documents_and_every_copy_is_packed(passed):
    assert max(count_doc_ids(passed[4]).values()) > 1 and set(
        count_doc_ids(passed[4])
    ) < set(count_doc_ids(passed[3]))
    assert count_doc_ids(
        chunk for chunk in passed[5] if chunk["start"] == 0
    ) == count_doc_ids(passed[4])


def test_empty_corpus_returns_no_rows(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
