"""NumPy helpers for 64-bit hashes and ragged arrays stored as contiguous segments.

Segment ``i`` of a ragged array is ``values[bounds[i]:bounds[i + 1]]``, and may be empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def previous(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Lag values by one within each segment, filling the first position with 0."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[bounds] = 0
    return shifted[:-1]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each int32 row into one binary value, which Spark transfers faster than a list."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * 4 * matrix.shape[1]
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(matrix.astype("<i4").tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column from ``to_list_array`` or ``to_binary_array`` back to a matrix."""
    array = pa.concat_arrays(
        column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    )
    if array.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(array.buffers()[2], "<i4", len(array) * width).reshape(
            -1, width
        )
    return array.flatten().to_numpy().reshape(-1, width)


@dataclass(frozen=True)
class SortedHashes:
    """A read-only map from distinct 64-bit hashes to numbers, using binary search for lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        keys, first_indices = np.unique(keys, return_index=True)
        return cls(keys, values[first_indices])

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self.keys):
            return np.full(keys.shape, default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)
