"""Hilbert curve indexing using Skilling's algorithm (2004)."""

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be less than ``2 ** bits``.

    Cells with consecutive indices are adjacent. A key uses ``bits`` bits per axis, up to 63 in total.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("the keys would not fit a signed 64-bit integer")
    axes = np.array(cells.T, np.int64)
    # Starting at the coarsest level, undo each sub-cube's reflection or axis swap.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the index; convert them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
