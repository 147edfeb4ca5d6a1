"""Learn a lexicon of words and stems that indicate toxicity from labelled texts in any language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import slice_by_size, combine_chunks
from sunledger.llm.common.texts import SLICE_BYTES
from sunledger.llm.common.vectors import to_matrix
from sunledger.llm.toxicity.features import (
    Lexicon,
    tokenize_and_normalize,
    extract_terms,
)

NUM_FOLDS = 8
# A term's toxic rate is estimated as the lower bound of a Wilson score interval with this z-score.
_SHRINKAGE = 2.0
# A term is included in a lexicon only if that lower bound raises the log odds of toxicity by at least this much.
_MIN_WEIGHT = 2.0
_COUNT_COLUMNS = [
    f"{label}{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]


def learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Learn one out-of-fold lexicon per fold from `(text, toxic, fold)`, followed by one learned from all folds.

    An example's features must come from the lexicon that excludes its fold; otherwise target leakage makes them look
    far more predictive than on new texts. At most `max_terms` distinct terms are kept across all lexicons, chosen by
    highest weight.
    """
    toxic_prior = (
        examples.agg(
            F.expr("(sum(toxic * length(text)) + 1) / (sum(length(text)) + 2)")
        ).first()[0]
        or 0.5
    )
    partial_counts = examples.mapInArrow(
        _count_terms,
        "term string, " + ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    def out_of_fold_counts(label: str) -> Column:
        fold_counts = [F.col(f"{label}{fold}") for fold in range(NUM_FOLDS)]
        return F.transform(
            F.array(*fold_counts, F.lit(0)),
            lambda holdout_count: sum(fold_counts) - holdout_count,
        )

    def compute_weight(toxic_count: Column, clean_count: Column) -> Column:
        margin = _SHRINKAGE * F.sqrt(
            toxic_count * clean_count / F.greatest(toxic_count + clean_count, F.lit(1))
            + _SHRINKAGE**2 / 4
        )
        lower_bound = (toxic_count + _SHRINKAGE**2 / 2 - margin) / (
            toxic_count + clean_count + _SHRINKAGE**2
        )
        log_odds_ratio = F.log(
            lower_bound / (1 - lower_bound) * ((1 - toxic_prior) / toxic_prior)
        )
        return F.when(log_odds_ratio >= _MIN_WEIGHT, log_odds_ratio).otherwise(0.0)

    weights = F.zip_with(
        out_of_fold_counts("toxic"), out_of_fold_counts("clean"), compute_weight
    )
    top_terms = (
        term_counts.filter(F.greatest(*_COUNT_COLUMNS[NUM_FOLDS:]) > 0)
        .select("term", weights.alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = combine_chunks(top_terms["term"])
    return [
        Lexicon(terms.filter(row > 0), row[row > 0])
        for row in to_matrix(top_terms["weights"], NUM_FOLDS + 1).T
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts by label and fold for each slice of examples. A word is counted once per text."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            examples = batch[chunk]
            tokens, normalized_vocab = tokenize_and_normalize(examples["text"])
            encoded_words = normalized_vocab.dictionary_encode()
            text_idx = np.repeat(np.arange(len(examples)), tokens.counts)
            text_word_pairs = pc.unique(
                text_idx << 32 | encoded_words.indices.to_numpy()[tokens.codes]
            ).to_numpy()
            column_idx = (
                examples["toxic"].to_numpy() * NUM_FOLDS + examples["fold"].to_numpy()
            )[text_word_pairs >> 32]
            for terms in extract_terms(encoded_words.dictionary):
                encoded_terms = terms.fill_null("").dictionary_encode()
                num_terms = len(encoded_terms.dictionary)
                flat_idx = (
                    column_idx * num_terms
                    + encoded_terms.indices.to_numpy()[text_word_pairs & 0xFFFFFFFF]
                )
                counts = np.bincount(
                    flat_idx, minlength=len(_COUNT_COLUMNS) * num_terms
                ).reshape(len(_COUNT_COLUMNS), num_terms)
                is_nonempty = pc.not_equal(encoded_terms.dictionary, "")
                yield pa.record_batch(
                    [encoded_terms.dictionary, *counts], ["term", *_COUNT_COLUMNS]
                ).filter(is_nonempty)
