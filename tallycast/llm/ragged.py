"""Ragged arrays backed by a flat NumPy array, with rolling hashes for spans and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def positions(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each list."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, in that order."""
        sizes = self.sizes()[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows in sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each ``values[start:end]`` from prefix sums, in constant time per span."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(
        values, powers[:-1], out=prefix_sums[1:], dtype=np.uint64, casting="unsafe"
    )
    np.cumsum(prefix_sums, out=prefix_sums)
    # Scale every span to exponent len(values), then divide that factor out, so hashes are position-independent.
    normalized = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * pow(_HASH_BASE, -len(values), 1 << 64)
    )
    return mix64(normalized.view(np.int64) + (ends - starts))


def ngram_hashes(words: Ragged, length: int) -> Ragged:
    """Hash every n-gram of ``length`` values in each list."""
    sizes = np.maximum(words.sizes() - length + 1, 0)
    starts = concat_ranges(words.offsets[:-1], sizes)
    return Ragged.of_sizes(span_hashes(words.values, starts, starts + length), sizes)
