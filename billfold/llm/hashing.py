"""Vectorized hashing of 64-bit integer arrays."""

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash a uint64 array along its last axis, returning one hash per row."""
    hashes = np.zeros(matrix.shape[:-1], np.uint64)
    for column in np.moveaxis(matrix, -1, 0):
        hashes = mix64(hashes + column + GOLDEN_RATIO_64)
    return hashes
