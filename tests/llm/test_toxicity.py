"""Tests for toxicity scoring on held-out documents. All abusive sentences are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.llm import queries
from sunledger.llm.toxicity.boosting import IsotonicCalibrator, BoostedTrees
from sunledger.llm.toxicity.classifier import drop_toxic, train_toxicity_model
from sunledger.llm.toxicity.features import FEATURES, Lexicon, extract_features
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
    make_documents_df,
    random_text,
)
from tests.support import make_df, read_rows, collect_rows, collect_sorted_values

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    report = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in report)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in report
    )
    held_out = [
        row for row in report if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    y_true, y_pred, scores = np.transpose(
        [
            (labels_by_id[row["doc_id"]], row["predicted"], row["score"])
            for row in held_out
        ]
    )
    assert y_true @ y_pred >= 0.9 * max(y_true.sum(), y_pred.sum())
    assert np.mean((scores - y_true) ** 2) < 0.015


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, corpus, tmp_path
):
    labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_rows(corpus, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs_df = with_conflicting_columns(
        queries.read_corpus_table(spark, corpus, "documents").drop("lang", "source")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    baseline, modified = (
        collect_sorted_values(queries.toxicity_scores(spark, path), "doc_id", "score")
        for path in (corpus, tmp_path)
    )
    assert baseline == modified and all(0 <= score <= 1 for _, score in baseline)


def test_learns_unknown_insults_and_detects_their_variants(spark):
    rng = Random(0)
    texts = [
        f"{random_text(rng, 40)} {'grubnik vorlash ' * (doc_id % 5 == 0)}{random_text(rng, 9)}"
        for doc_id in range(600)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(700)
    ]
    labels += [labels[0], {"doc_id": 1}, {"toxic": 1}]
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=400,
    )

    clean_rows = edge_case_documents()
    toxic_rows = [
        {"text": f"{random_text(rng, 40)} {insults}"}
        for insults in ("vorlash grubnik", "GRUBN1K, v0rl@sh!")
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, clean_rows + toxic_rows, DOCUMENTS_SCHEMA)
    )
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_values(filtered_df, "text") == collect_sorted_values(
        make_df(spark, clean_rows, DOCUMENTS_SCHEMA), "text"
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, ["some words", "other words", None])
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        collect_sorted_values(docs_df.select(model.score().alias("score")), "score")
        == [score] * 3
    )


def test_empty_input_returns_empty_output(spark, no_documents):
    model = train_toxicity_model(
        no_documents, spark.createDataFrame([(0, 1)], LABELS_SCHEMA)
    )
    assert drop_toxic(no_documents, model, 0.7).collect() == []


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are an id1ot!!", "idiot", "you", ""])
    features = extract_features(texts, Lexicon(pa.array(["idio-"]), np.array([3.0])))
    sentence_features, single_word_features = (
        dict(zip(FEATURES, row)) for row in features[:2]
    )
    expected = {
        "insult_density": 1 / 4,
        "stem_density": 3 / 4,
        "word_density": 0,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 3 / 18,
        "shouting_rate": 1 / 4,
        "exclamation_rate": 2 / 18,
        "obfuscation_rate": 1 / 4,
    }
    assert {name: sentence_features[name] for name in expected} == pytest.approx(
        expected
    )
    assert (
        single_word_features["second_person_proximity"] == 0 and not features[3].any()
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)).astype(int)
    assert (
        np.mean(
            (
                BoostedTrees.fit(features[:2000], labels[:2000]).margins(
                    features[2000:]
                )
                > 0
            )
            == labels[2000:]
        )
        > 0.96
    )


def test_isotonic_calibration_matches_max_min_formula():
    labels = (np.random.default_rng(0).random(40) < np.linspace(0, 1, 40)).astype(int)
    expected = [
        max(
            min(labels[start : end + 1].mean() for end in range(i, 40))
            for start in range(i + 1)
        )
        for i in range(40)
    ]
    assert IsotonicCalibrator.fit(np.arange(40.0), labels)(
        np.arange(40.0)
    ) == pytest.approx(expected)
