"""Vectorized word splitting and word-window hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.common.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    iter_row_slices,
    to_binary_array,
)

# Texts are processed in slices of this size to bound temporary arrays and keep them in CPU cache.
SLICE_BYTES = 2**19
SLICE_ROWS = 1024

_SPANS_PER_STEP = 2**15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def slices(
        cls, column: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[slice, "Texts"]]:
        """Yield bounded batches of whole texts with their row slices. Nulls become empty texts."""
        strings = column.fill_null("").cast(pa.large_binary())
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offset_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        for row_slice in iter_row_slices(offsets, SLICE_BYTES, SLICE_ROWS):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow string array."""
        return to_binary_array(self.offsets, self.data).view(pa.string())

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters converted to lower case."""
        is_upper = (self.data - ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == ord(" ")) | ((self.data - ord("\t")) < 5)

    def word_counts(self) -> np.ndarray:
        """Count the words in each text, splitting on ASCII whitespace."""
        is_space = self.is_space()
        can_start_word = np.r_[True, is_space]
        can_start_word[self.offsets] = True
        return np.diff(
            np.searchsorted(
                np.flatnonzero(can_start_word[:-1] & ~is_space), self.offsets
            )
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SPANS_PER_STEP):
            batch = slice(batch_start, batch_start + _SPANS_PER_STEP)
            hashes[batch] = _lane_sums(lanes, starts[batch], ends[batch])
        return hashes


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split ``texts`` into words and hash each word."""
        is_space = texts.is_space()
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] != is_space[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(starts, ends, texts.span_hashes(starts, ends), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_hashes(
        self, window_starts: np.ndarray, widths: np.ndarray | int, seed: int
    ) -> np.ndarray:
        """Compute the Rabin-Karp hash of the ``widths`` words from each of ``window_starts``.

        The hash is a polynomial in the word hashes modulo 2**64, computed as a difference of prefix
        sums, so each window costs O(1) at any width. Different seeds give independent hashes.
        """
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        terms = mix64(self.hashes ^ np.uint64(base)) * self._powers(base)
        np.cumsum(terms, out=prefix_sums[1:])
        window_sums = prefix_sums[window_starts + widths] - prefix_sums[window_starts]
        return mix64(window_sums * self._powers(pow(base, -1, 2**64))[window_starts])

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))


def _lane_sums(lanes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum each span's eight-byte lanes, after mixing each with its distance from the span's end."""
    lane_counts = (ends - starts + 7) >> 3
    lane_offsets = lengths_to_offsets(lane_counts)
    positions = np.repeat(starts - 8 * lane_offsets[:-1], lane_counts) + np.arange(
        0, 8 * lane_offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, lane_counts) - positions
    masked_lanes = lanes[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(masked_lanes + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        lane_offsets[:-1],
    )
