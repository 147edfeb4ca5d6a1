"""Helpers for vectorized processing of whole texts in size-bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    pack_column,
    slice_by_size,
    unpack_column,
)

# The working memory of the text operators is a small multiple of this, or of the longest text.
SLICE_BYTES = 1 << 20
# Keep Arrow batches small: the JVM and the Python worker each hold several batch-sized buffers off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `func` to slices of `sanitized_text` as an Arrow UDF that returns one value per text.

    As a side effect, sets `BATCH_SETTING` on the active session unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, _BATCH_BYTES)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.chunked_array(
            [func(texts[chunk]).cast(return_type) for chunk in slices], return_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_slices, from_arrow_type(return_type))(sanitized_text())


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of the byte values that match a single-byte regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Dictionary encoding lets callers process each distinct word once."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    spellings: pa.Array
    codes: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_byte_mask: np.ndarray,
        split_at_wide_marks: bool = False,
    ) -> TokenizedTexts:
        """Tokenize texts into runs of bytes in `word_byte_mask`, which must include all non-ASCII bytes.

        Create the mask with `build_byte_mask`. `starts` and `ends` are offsets into `data`, the concatenated text
        bytes; `codes` index the vocabulary in `spellings`. `text_bounds` and `word_bounds` hold each text's byte
        and word offsets. `split_at_wide_marks` also splits on the multi-byte punctuation and spaces of Latin-1 and
        U+2000 to U+203F, such as curly quotes and dashes.
        """
        data, text_bounds = unpack_column(texts)
        in_word = np.frombuffer(
            bytearray(data).translate(word_byte_mask.tobytes()), bool
        )
        if split_at_wide_marks:
            latin1_idx = np.flatnonzero(data == 0xC2)
            punct_idx = np.flatnonzero(data == 0xE2)
            punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
            in_word[
                np.concatenate(
                    [
                        latin1_idx,
                        latin1_idx + 1,
                        punct_idx,
                        punct_idx + 1,
                        punct_idx + 2,
                    ]
                )
            ] = False
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = (
            pack_column(data[in_word], sizes_to_offsets(ends - starts))
            .view(pa.string())
            .dictionary_encode()
        )
        word_bounds = np.searchsorted(starts, text_bounds)
        return cls(
            data,
            text_bounds,
            starts,
            ends,
            word_bounds,
            words.dictionary,
            words.indices.to_numpy(),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.word_bounds, word_indices, side="right") - 1
