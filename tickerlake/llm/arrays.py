"""Indexing helpers for ragged arrays: many short lists concatenated into one NumPy array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2^64 divided by the golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for each i."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is under `limit`."""
    starts = np.flatnonzero(np.diff(bounds_of(sizes)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def hash_windows(values: np.ndarray, starts: np.ndarray, offsets) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the unsigned values at `offsets` from each start."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        hashes ^= values[offset:][starts]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def flatten(list_array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into (row indices, elements), treating null lists as empty."""
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return get_parent_indices(sizes), list_array.flatten()
