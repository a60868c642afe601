"""Ragged arrays stored as flat values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: the odd multiplier used in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``length`` values by repeatedly doubling the hashed span."""
    hashes, span = mix64(values.astype(np.uint64)), 1
    while span < length:
        step = min(span, length - span)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        span += step
    return hashes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the rows of ``data`` in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def as_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
