"""Hilbert curve indices in any number of dimensions (Skilling 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates. Coordinates must be below `2 ** bits`."""
    if cells.shape[1] * bits > 63:
        raise ValueError("A Hilbert key must fit in 63 bits")
    axes = cells.T.astype(np.int64)
    # From the most significant bit down, undo the reflection or axis swap that the curve applies in each subcube.
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code, so decode by XORing each with the previous key bit.
            keys = keys << 1 | (axis >> bit ^ keys) & 1
    return keys
