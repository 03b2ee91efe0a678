"""Byte strings packed into a contiguous buffer for vectorized processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


def bytes_excluding(excluded: bytes) -> bytes:
    return bytes(byte for byte in range(256) if byte not in excluded)


NON_WHITESPACE = bytes_excluding(WHITESPACE)


class WordSpans(NamedTuple):
    """Word boundaries in the buffer. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of byte strings, where string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def is_in(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each string that are in `byte_set`."""
        return count_flags_per_run(self.is_in(byte_set), self.offsets)

    def words(self, word_bytes: bytes = NON_WHITESPACE) -> WordSpans:
        """Find the maximal runs of `word_bytes` within each string."""
        in_word = self.is_in(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def vocabulary(self, words: WordSpans) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode `words`, returning the distinct words and each word's index."""
        # Mark the gaps between words as null entries to avoid copying the words.
        bounds = np.full(2 * len(words.starts) + 1, len(self.data))
        bounds[:-1:2], bounds[1::2] = words.starts, words.ends
        validity_bitmap = bytes([0b01010101]) * (len(bounds) // 8 + 1)
        buffers = [pa.py_buffer(part) for part in (validity_bitmap, bounds, self.data)]
        entries = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        encoded = entries.dictionary_encode()
        return encoded.dictionary, encoded.indices.drop_null().to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def count_flags_per_run(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags set in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash that spreads 64-bit integers evenly over their range."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values * np.uint64(0xD6E8FEB86659FD93)
