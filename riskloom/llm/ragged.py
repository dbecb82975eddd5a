"""Ragged arrays: variable-length rows in one flat buffer, used by tasks to store texts, words and token ids."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and the rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """Build from an Arrow string or binary column without nulls, reinterpreting its bytes as ``dtype``."""
        _, offsets_buffer, data_buffer = (
            column := column.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build from an Arrow column of numeric lists without nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def cut(cls, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Build a ragged array with one row per slice ``values[start:stop]``."""
        return cls(
            values[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    @classmethod
    def joined(cls, arrays: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def each(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast a per-row array to align with ``values``, repeating each entry by its row's length."""
        return np.repeat(per_row, self.lengths)

    def sums(self, per_value: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum an array aligned with ``values`` within each row."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            per_value, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices."""
        return Ragged.cut(self.values, self.offsets[indices], self.offsets[indices + 1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        return Ragged(values, self.offsets)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype.str),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string column."""
        return self.to_binary().view(pa.string())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
