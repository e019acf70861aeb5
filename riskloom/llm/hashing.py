"""Vectorized 64-bit hashing."""

import numpy as np


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each value with the SplitMix64 generator's bijective output function."""
    mixed = values.astype(np.uint64) + (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes distinct by mixing in their occurrence index. First occurrences are unchanged."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes
    ordinals = np.empty_like(hashes)
    ordinals[np.argsort(hashes, kind="stable")] = np.arange(
        len(hashes)
    ) - np.searchsorted(sorted_hashes, sorted_hashes)
    return np.where(ordinals > 0, splitmix64(hashes + splitmix64(ordinals)), hashes)
