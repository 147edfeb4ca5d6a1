"""Moving between Arrow and NumPy inside a task, and index arithmetic on runs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as its values of `dtype` end to end, and the bounds of each row among them."""
    column = combine_chunks(column.cast(pa.large_binary()))
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary column whose rows hold the values between consecutive bounds."""
    offsets = (
        pa.array(np.asarray(bounds) * values.itemsize).cast(pa.int32()).buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes of several ranges, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices of items that each hold less than `limit`, not counting their last item."""
    return [
        slice(*ends)
        for ends in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, and the end, the next eight bytes as a little-endian number; zeros follow the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
