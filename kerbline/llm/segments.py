"""Helpers for ragged arrays stored as contiguous segments of a flat array."""

import numpy as np


def find_segments(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return lengths.cumsum() - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return (starts - offsets(lengths)).repeat(lengths) + np.arange(lengths.sum())
