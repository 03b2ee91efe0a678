"""Task-local suffix sampling and sorting for duplicate substring detection.

A *window* is a substring of the minimum duplicate length. Each has an *anchor* in its first half
that depends only on its content, so identical windows have the same anchor. Adjacent windows
usually share an anchor, and a single record of the suffix at that anchor represents all of them.
Sampling follows Groot Koerkamp and Pibiri, "The mod-minimizer" (2024), and sorting follows
Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotline.llm.texts import Texts, changes, sizes_to_offsets, find_run_indices, mix64

DIGIT_BYTES = 8
SHORTEST_WINDOW, LONGEST_WINDOW = 10, 500

# Scan windows in batches small enough to fit in the CPU cache and use 16-bit positions.
WINDOW_BATCH_SIZE = (1 << 16) - LONGEST_WINDOW
GRAM_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Anchor positions (`place`), each shared by the windows starting at `first` through `last`."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Anchor selection and suffix record layout for sliding windows of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not SHORTEST_WINDOW <= self.length <= LONGEST_WINDOW:
            raise ValueError(
                f"a repeat must have {SHORTEST_WINDOW} to {LONGEST_WINDOW} bytes"
            )

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions at the start of a window."""
        return (self.length - 6) // 2

    @property
    def lead(self) -> int:
        """Number of leading suffix bytes contained in every window that shares the anchor."""
        return self.length - self.reach + 1

    @property
    def spacing(self) -> float:
        """Expected distance between consecutive anchors."""
        return (2 * self.reach + 1) / 3

    @property
    def record(self) -> np.dtype:
        """Suffix record dtype: `string`, document `rank`, `block` and offset within it (`place`).

        `string` holds the bytes from the anchor onward, then the bytes before it, then the
        distances back to the starts of its first and last windows. Bytes outside all of its
        windows are zeroed.
        """
        field = ("string", np.uint8, self.length + self.reach + 1)
        return np.dtype(
            [field, ("rank", np.int64), ("block", np.int64), ("place", np.uint32)]
        )

    def anchors(self, texts: Texts) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        empty = Anchors(*np.zeros((3, 0), np.int64))
        return Anchors(
            *map(np.concatenate, zip(empty, *self._scan(texts), strict=True))
        )

    def lead_hashes(self, texts: Texts, anchors: Anchors) -> np.ndarray:
        digits = _digits_at(texts.data)
        hashes = np.zeros(len(anchors.place), np.uint64)
        for offset in (
            *range(0, self.lead - DIGIT_BYTES, DIGIT_BYTES),
            self.lead - DIGIT_BYTES,
        ):
            hashes = mix64(hashes ^ digits[anchors.place + offset])
        return hashes

    def surroundings(self, texts: Texts) -> np.ndarray:
        """Return, for each position, a view of all bytes a window anchored there could cover."""
        padded = bytes(self.reach - 1) + texts.data + bytes(self.length)
        return sliding_window_view(
            np.frombuffer(padded, np.uint8), self.reach - 1 + self.length
        )

    def strings(self, contexts: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Build the `string` field of each anchor's record."""
        lookback = np.column_stack(
            (anchors.place - anchors.first, anchors.place - anchors.last)
        )
        offsets = np.arange(1 - self.reach, self.length)
        shifts = np.arange(self.reach)[:, None]
        mask = (offsets >= -shifts)[lookback[:, 0]] & (offsets < self.length - shifts)[
            lookback[:, 1]
        ]
        before, after = np.hsplit(contexts[anchors.place] * mask, [self.reach - 1])
        return np.hstack((after, before, lookback.astype(np.uint8)))

    def starting(
        self, lookback: int, strings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and contents of windows starting `lookback` bytes before an anchor."""
        rows = np.flatnonzero(
            (strings[:, -2] >= lookback) & (strings[:, -1] <= lookback)
        )
        return rows, np.hstack(
            (strings[rows, -2 - lookback : -2], strings[rows, : self.length - lookback])
        )

    def _scan(self, texts: Texts) -> Iterator[Anchors]:
        """Yield the anchors for each batch of windows.

        A window is anchored at its minimum-hash n-gram. If that lies beyond the first `reach`
        positions, the anchor moves back by `reach`, so the n-gram ends the `lead` bytes instead.
        """
        gram_count = 2 * self.reach
        unused_bits = 8 * (DIGIT_BYTES - (self.length - gram_count + 1))
        multiplier = np.uint64((GRAM_MULTIPLIER << unused_bits) % 2**64)
        digits = _digits_at(texts.data)
        window_count = len(texts.data) - self.length + 1
        for start in range(0, window_count, WINDOW_BATCH_SIZE):
            count = min(WINDOW_BATCH_SIZE, window_count - start)
            positions = np.arange(count + gram_count - 1, dtype=np.uint32)
            hashes = (digits[start : start + len(positions)] * multiplier >> 48).astype(
                np.uint32
            )
            min_pos = _sliding_minimum(hashes << 16 | positions, gram_count) & 0xFFFF
            anchor = min_pos - (min_pos - positions[:count] >= self.reach) * np.uint32(
                self.reach
            )

            run_starts = np.flatnonzero(changes(anchor))
            anchor_pos = anchor[run_starts].astype(np.int64) + start
            text_idx = find_run_indices(texts.offsets, anchor_pos)
            first = np.maximum(run_starts + start, texts.offsets[text_idx])
            last = np.append(run_starts[1:], count) + start - 1
            last = np.minimum(last, texts.offsets[text_idx + 1] - self.length)
            yield Anchors(
                *(column[first <= last] for column in (anchor_pos, first, last))
            )


def multikey_quicksort(
    strings: np.ndarray, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and where runs of equal rows start in it.

    Rows are partitioned three ways around an eight-byte pivot digit, and rows equal to the pivot
    advance to their next digit. Each step is vectorized across all unfinished partitions.
    If `groups` provides ascending labels, rows are sorted and compared within each group.
    """
    row_count = len(strings)
    digit_count = -(-strings.shape[1] // DIGIT_BYTES)
    padded = np.zeros((row_count, digit_count * DIGIT_BYTES), np.uint8)
    padded[:, : strings.shape[1]] = strings
    digits = padded.view(">u8").astype(np.uint64).ravel()

    order = np.empty(row_count, np.int64)
    is_run_start = np.zeros(row_count, bool)
    starts = np.flatnonzero(changes(np.zeros(row_count) if groups is None else groups))
    sizes = np.diff(starts, append=row_count)
    depth = np.zeros_like(starts)
    cursors = np.arange(row_count) * digit_count
    rng = np.random.default_rng(0)
    while len(starts):
        digit, offsets = digits[cursors], sizes_to_offsets(sizes)[:-1]
        pivot = np.repeat(digit[offsets + rng.integers(sizes)], sizes)
        lt, gt = digit < pivot, digit > pivot
        lt_count, gt_count = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (lt, gt)
        )
        cursors = np.concatenate((cursors[lt], cursors[~(lt | gt)] + 1, cursors[gt]))
        starts = np.concatenate((starts, starts + lt_count, starts + sizes - gt_count))
        sizes = np.concatenate((lt_count, sizes - lt_count - gt_count, gt_count))
        depth = np.concatenate((depth, depth + 1, depth))

        active = (sizes > 1) & (depth < digit_count)
        done = np.flatnonzero(~active & (sizes > 0))
        active_rows = np.repeat(active, sizes)
        rows = (
            cursors[~active_rows] - np.repeat(depth[done], sizes[done])
        ) // digit_count
        shifts = np.repeat(
            starts[done] - sizes_to_offsets(sizes[done])[:-1], sizes[done]
        )
        order[np.arange(len(rows)) + shifts], is_run_start[starts[done]] = rows, True
        cursors = cursors[active_rows]
        starts = starts[active]
        sizes = sizes[active]
        depth = depth[active]
    return order, np.flatnonzero(is_run_start)


def as_keys(strings: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to scalar keys with the same sort order."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def _digits_at(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(DIGIT_BYTES), strides=(1,))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
