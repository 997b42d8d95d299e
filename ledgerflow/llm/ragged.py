"""Helpers for ragged arrays: variable-length lists stored as flat values plus start offsets."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def split_by_budget(lengths: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of consecutive lists within ``budget``; an oversized list gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_matching_indices(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``keys`` and ``sorted_values`` of every pair of equal values."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lower_bounds = np.searchsorted(sorted_values, keys)
    key_indices = np.flatnonzero(sorted_values.take(lower_bounds, mode="clip") == keys)
    counts = (
        np.searchsorted(sorted_values, keys[key_indices], "right")
        - lower_bounds[key_indices]
    )
    return np.repeat(key_indices, counts), concat_ranges(
        lower_bounds[key_indices], counts
    )
