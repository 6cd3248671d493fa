"""Executor-side helpers for hashing and for ragged arrays stored as flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64 (Steele et al., OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `window_size` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [`start`, `start + size`) of all rows."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of consecutive equal keys."""
    mask = np.ones(len(keys[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding `limit` by at most its last row's size."""
    chunk_starts = np.flatnonzero(
        is_run_start(offsets_of(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(sizes), pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
