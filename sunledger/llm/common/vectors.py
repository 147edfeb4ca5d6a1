"""Helpers for processing embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import combine_chunks


def is_valid_vector(vector: Column) -> Column:
    """Check that cosine similarity is defined: the vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to `width`."""
    vectors = combine_chunks(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, so squares cannot overflow and cosines are unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    matrix = rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
