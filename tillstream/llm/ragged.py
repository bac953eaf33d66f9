"""Variable-length rows stored as flat value and offset arrays for vectorized batch processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.Array) -> Ragged:
        """Create a view of an Arrow binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Convert an Arrow column of numeric lists, treating null lists as empty."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row, returning a flat array."""
        return np.repeat(row_values, self.lengths)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return an array with the same row offsets and the given values."""
        return Ragged(values, self.offsets)

    def view(self, dtype: type | str) -> Ragged:
        """Reinterpret rows of bytes as ``dtype``."""
        return Ragged(self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize)

    def regroup(self, bounds: np.ndarray) -> Ragged:
        """Concatenate adjacent rows so that output row ``i`` contains input rows ``bounds[i]:bounds[i + 1]``."""
        return Ragged(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def reduce(self, ufunc: np.ufunc, dtype: type = np.int64) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        result = np.zeros(len(self), dtype)
        is_non_empty = self.lengths > 0
        result[is_non_empty] = ufunc.reduceat(
            self.values, self.starts[is_non_empty], dtype=dtype
        )
        return result

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's sorted distinct values and their counts."""
        sorted_rows = self.holding(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.starts[self.lengths > 0]] = True
        return sorted_rows.where(is_first), run_lengths(is_first)

    def distinct(self) -> Ragged:
        return self.tally()[0]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def run_lengths(is_first: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_first), append=len(is_first))
