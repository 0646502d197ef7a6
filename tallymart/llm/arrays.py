"""NumPy helpers for hashing and ragged arrays, used inside Spark tasks."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def generate_salts(count: int, seed: int = 0) -> np.ndarray:
    """Return the first ``count`` values of a deterministic sequence of odd 64-bit integers."""
    return splitmix64(
        np.arange(count, dtype=np.uint64) + splitmix64(np.array([seed]))
    ) | np.uint64(1)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array.

        Unsigned values are reinterpreted as signed because Spark has no unsigned types.
        """
        values = self.values
        if values.dtype.kind == "u":
            values = values.view(f"i{values.itemsize}")
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        starts = Ragged.of_lengths(
            np.repeat(self.offsets[row_indices], lengths), lengths
        )
        return starts.with_values(self.values[starts.values + starts.places()])

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        is_nonempty = self.lengths() > 0
        sums = np.zeros(len(self))
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=float
        )
        return sums

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts in that row."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        is_first = np.ones(len(sorted_values) + 1, dtype=bool)
        is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_first[self.offsets] = True
        return self.with_values(sorted_values).where(is_first[:-1]), np.diff(
            np.flatnonzero(is_first)
        )


class HashLookup:
    """Binary search over distinct 64-bit hashes, with a bitmap prefilter to reject most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 6, 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._is_possible = np.zeros(2**prefix_bits, dtype=bool)
        self._is_possible[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes`` (ascending) and in the lookup keys."""
        candidates = np.flatnonzero(
            self._is_possible[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted, hashes[candidates], side="right") - 1
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
