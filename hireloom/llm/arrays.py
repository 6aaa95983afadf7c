"""Helpers for ragged NumPy arrays, stored as a flat array of values plus per-row counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` of all rows."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def reduce_rows(
    values: np.ndarray, counts: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with `ufunc` (sum by default) using a 64-bit dtype; empty rows give 0."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    result = np.zeros(len(counts), dtype)
    nonempty = counts > 0
    result[nonempty] = ufunc.reduceat(
        values, counts_to_offsets(counts)[:-1][nonempty], dtype=dtype
    )
    return result


def append_to_rows(values: np.ndarray, counts: np.ndarray, suffix: int) -> np.ndarray:
    """Return the flat values with `suffix` appended to every row."""
    return np.insert(values, counts_to_offsets(counts)[1:], suffix)


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield `[start, end)` row ranges totalling at most `limit`; larger rows get their own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets = counts_to_offsets(counts) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def from_binary(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary` into flat values and per-row counts."""
    rows = rows.cast(pa.large_binary())
    _, offset_buffer, data = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def to_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
