"""Test source mixing targets against exact fractions, and check the properties of dependent rounding."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from sunledger.llm import queries
from sunledger.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import make_df, collect_rows, collect_sorted_values


def exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: Fraction(remaining * weight, sum(weights.values()))
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_source_totals_are_within_half_a_document_of_exact_targets(
    spark, corpus, documents
):
    rows_with_size = [
        (row, len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")))
        for row in documents
    ]
    source_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for row, size in rows_with_size:
        source_sizes[row["source"]] += size
        doc_sizes[row["source"]][row["doc_id"], row["text"]] += size
    targets = exact_targets(source_sizes)
    source_by_doc_id = {row["doc_id"]: row["source"] for row in documents}
    assert any(targets[name] == 3 * source_sizes[name] for name in source_sizes)

    report = collect_rows(queries.source_mix(spark, corpus))
    sampled_sizes = Counter()
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (row["doc_id"], n) for row, n in rows_with_size
    )
    for row in report:
        source = source_by_doc_id[row["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            abs(row["copies"] - targets[source] / source_sizes[source]) < 1
            and row["taken"] <= 3 * row["size"]
        )
        sampled_sizes[source] += row["taken"]
    assert all(
        abs(sampled_sizes[name] - targets[name])
        <= max(doc_sizes[name].values()) / 2 + 1e-6
        for name in source_sizes
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents of 1, 5 or 25 words, split between a large source and a small one."""
    columns = [
        "id AS doc_id",
        "repeat('w ', int(pow(5, id % 3))) AS text",
        "if(id < 9000, 'hot', 'rare') AS source",
    ]
    return spark.range(12_000).selectExpr(*columns)


def test_deep_rounding_tree_preserves_totals_and_sampling_rate_per_size(skewed):
    plan_pdf = plan_mix(
        skewed, {"hot": 9, "rare": 31}, max_copies=4, fan_in=8
    ).toPandas()
    for source, rate in (("hot", 0.3), ("rare", 3.1)):
        source_pdf = plan_pdf[plan_pdf.source == source]
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum()
                - source_pdf.target.iloc[0]
            )
            <= 12.5
        )
        assert np.allclose(source_pdf.groupby("size").copies.mean(), rate, atol=0.035)


def test_heavily_duplicated_rows_are_not_rounded_as_one_unit(spark):
    columns = [
        "if(id % 3 = 0, -1, id) AS doc_id",
        "'a b c d' AS text",
        "'only' AS source",
        "id % 7 AS shelf",
    ]
    docs_df = spark.range(3000).selectExpr(*columns)
    plan_rows = collect_sorted_values(
        plan_mix(docs_df, [1], budget=1.4), "doc_id", "shelf", "copies"
    )
    assert Counter(copies for doc_id, _, copies in plan_rows if doc_id == -1) == {
        1: 600,
        2: 400,
    }
    assert sum(copies for *_, copies in plan_rows) == 4200
    assert plan_rows == collect_sorted_values(
        plan_mix(with_conflicting_columns(docs_df), [1], budget=1.4),
        "doc_id",
        "shelf",
        "copies",
    )


def test_short_documents_offset_rounding_error_of_long_document(spark):
    columns = [
        "id AS doc_id",
        "repeat('w ', if(id < 5, 4000, 10)) AS text",
        "string(id % 5) AS source",
    ]
    plan_pdf = plan_mix(
        spark.range(3000).selectExpr(*columns), [1], budget=0.45
    ).toPandas()
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum()
                - source_pdf.target.iloc[0]
            )
            <= 5
        )
    assert set(plan_pdf.copies) == {0, 1}


def test_sampling_is_determined_by_seed(skewed):
    def collect_plan(docs_df, seed):
        return collect_sorted_values(
            plan_mix(docs_df, [1, 2], seed=seed), "doc_id", "copies"
        )

    assert (
        collect_plan(skewed, 0)
        == collect_plan(with_conflicting_columns(skewed), 0)
        != collect_plan(skewed, 1)
    )


def test_mix_replicates_full_rows_without_python_udfs(spark):
    rows = [
        (1, "a b", "kept"),
        (2, "c d e f", "unlisted"),
        (3, None, "kept"),
        (4, "", None),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [dict(zip(["doc_id", "text", "source"], row)) for row in rows],
            DOCUMENTS_SCHEMA,
        )
    )
    mixed_df = mix_sources(docs_df, {"kept": 1, None: 1})
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_values(mixed_df, "doc_id", "copies")
        == [(1, "extra")] * 3 + [(3, "extra")] * 3
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert plan_mix(no_documents, [1]).collect() == []


def test_rejects_negative_weights(no_documents):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(no_documents, [1, -1])
