"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration.

Spark samples the labelled data, learns the lexicons and computes the features. Only the sample's small feature
matrix is collected to the driver to fit the trees. Scoring is a single pass over the corpus, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import slice_by_size
from sunledger.llm.common.frames import bounded_sample
from sunledger.llm.common.texts import SLICE_BYTES, apply_text_udf, sanitized_text
from sunledger.llm.common.vectors import to_list_array, to_matrix
from sunledger.llm.toxicity.boosting import IsotonicCalibrator, BoostedTrees
from sunledger.llm.toxicity.features import FEATURES, Lexicon, extract_features
from sunledger.llm.toxicity.lexicon import NUM_FOLDS, learn_lexicons
from sunledger.session import checkpoint_to_shared_folder

# Each ensemble holds out a subset of the examples; its margins on that subset are used to calibrate the scores.
_NUM_ENSEMBLES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Scores depend only on the input text."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: IsotonicCalibrator

    def score(self) -> Column:
        """Return the probability that each row's full `text` is toxic. Null text is scored as an empty string."""
        return apply_text_udf(self.score_texts, pa.float64())

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in an in-memory Arrow array."""
        features = extract_features(texts, self.lexicon)
        return pa.array(
            self.calibration(
                np.mean(
                    [ensemble.margins(features) for ensemble in self.ensembles], axis=0
                )
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on `(doc_id, text)` documents joined to binary `(doc_id, toxic)` labels.

    At most `max_examples` documents are used, sampled by a hash of their id, and the lexicon keeps at most `max_terms`
    terms. Null ids and labels are skipped. An id with multiple labels is toxic if any of them is, and an id with
    multiple texts uses the lexicographically greatest. Identical texts are deduplicated. With no examples, or only
    clean ones, all scores are 0; with only toxic ones they are 1. Other columns are ignored.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = checkpoint_to_shared_folder(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, max_examples, "doc_id"))
    examples = checkpoint_to_shared_folder(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(
            F.max("toxic").alias("toxic"),
            F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).alias("fold"),
        )
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, max_terms)
    features, targets, folds = _out_of_fold_features(examples, out_of_fold_lexicons)

    ensembles, margins = [], np.zeros(len(features))
    for ensemble_idx in range(_NUM_ENSEMBLES):
        is_holdout = folds % _NUM_ENSEMBLES == ensemble_idx
        ensembles.append(BoostedTrees.fit(features[~is_holdout], targets[~is_holdout]))
        margins[is_holdout] = ensembles[-1].margins(features[is_holdout])
    return ToxicityModel(lexicon, ensembles, IsotonicCalibrator.fit(margins, targets))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, unmodified."""
    return docs.filter(model.score() < threshold)


def _out_of_fold_features(
    examples: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the examples' out-of-fold features, labels and fold ids, in an order independent of partitioning."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in slice_by_size(
                    pc.binary_length(fold_rows["text"]).to_numpy(), SLICE_BYTES
                ):
                    features = to_list_array(
                        extract_features(fold_rows["text"][chunk], lexicon)
                    )
                    yield fold_rows[chunk].drop_columns("text").append_column(
                        "features", features
                    )

    keyed_df = examples.select("text", F.xxhash64("text").alias("key"), "toxic", "fold")
    table = keyed_df.mapInArrow(
        featurize, "key long, toxic int, fold long, features array<double>"
    ).toArrow()
    table = table.sort_by("key")
    return (
        to_matrix(table["features"], len(FEATURES)),
        table["toxic"].to_numpy(),
        table["fold"].to_numpy(),
    )
