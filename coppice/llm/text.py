"""Vectorized word splitting and hashing on UTF-8 bytes, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.llm.arrays import (
    to_binary_array,
    run_start_mask,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    from_binary_array,
)

WHITESPACE = b" \t\n\v\f\r"

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from a string or binary column, treating nulls as empty texts."""
        return cls(*from_binary_array(column))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary column."""
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and row index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), segment_ids(
            window_counts
        )


def split_words(texts: Texts, separators: bytes = WHITESPACE) -> WordSpans:
    """Split each text into words, defined as maximal runs of bytes not in ``separators``."""
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(
        b"\0" + texts.data.tobytes().translate(is_word_byte) + b"\0", bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word > prev_in_word
    is_end = prev_in_word > next_in_word
    is_start[texts.offsets], is_end[texts.offsets] = (
        next_in_word[texts.offsets],
        prev_in_word[texts.offsets],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end), np.searchsorted(starts, texts.offsets)
    )


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian integer, zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: Texts, words: WordSpans, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word. Different seeds give independent hashes."""
    lengths = words.end - words.start
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = counts_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    values = sliding_uint64_view(texts.data)[
        np.repeat(words.start, chunk_counts) + 8 * chunk_indices
    ]
    values[chunk_offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
    salts = mix64(
        (
            np.arange(chunk_counts.max(initial=0), dtype=np.uint64)
            + np.uint64((seed << 32) + 1)
        )
        * GOLDEN_GAMMA
    )
    prefix_sums = np.cumsum(mix64(values ^ salts[chunk_indices]))[chunk_offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        span += step
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:] + np.uint64(span))
    return hashes


def repeated_word_mask(words: WordSpans, hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by a ``width``-word window that repeats within the same text."""
    window_starts, rows = words.windows(width)
    keys = (
        hash_windows(hashes, width)[window_starts]
        + rows.astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    repeated_starts = window_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(width):
        covered[repeated_starts + offset] = True
    return covered
