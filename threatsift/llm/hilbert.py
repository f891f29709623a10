"""Compute Hilbert curve indices in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of coordinates below ``2**bits``.

    Consecutive indices map to adjacent grid cells, so a run of sorted points fills a compact box.
    """
    axes = np.array(grid_coords.T, np.uint16, order="C")
    bit_masks = [np.uint16(1 << shift) for shift in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        lower_mask = bit_mask - 1
        for axis in axes:
            # Invert the first axis's lower bits if the bit is set; else swap them with this axis's.
            is_bit_set = (axis & bit_mask) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit_mask in bit_masks:
        axes ^= np.where(last_axis & bit_mask, bit_mask - 1, 0)
    bit_planes = [axes.T >> shift & 1 for shift in reversed(range(bits))]
    return np.packbits(np.hstack(bit_planes), axis=1)
