"""Vectorized NumPy hashing, for pseudorandom draws that are deterministic across tasks."""

from __future__ import annotations

import numpy as np


def mix(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values using the SplitMix64 multipliers."""
    mixed = first.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed = mixed + np.asarray(second).astype(np.uint64, copy=False)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def uniform(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each pair."""
    return (mix(mix(first, second), 1) >> np.uint64(11)).view(np.int64) / 2**53
