"""Vectorized word splitting and sliding-window hashing for a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from taxaforge.functions.hashing import mix

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SPACE = ord(" ")

# Byte translation tables that define words by mapping separators to spaces. Some also fold case.
CASE_SENSITIVE_TABLE = bytes(
    _SPACE if byte in WHITE_SPACE else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 32


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` consecutive values in O(log width) array operations.

    The last step may combine overlapping halves, which is valid for hashes and minima but not sums.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across all texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[offsets[t]]`` and has
    the ``counts[t]`` words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            lengths, blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            longer_words = np.flatnonzero(lengths > offset)
            byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[longer_words] - offset, 8)]
            hashes[longer_words] = mix(
                hashes[longer_words],
                blocks[self.starts[longer_words] + offset] & byte_masks,
            )
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``width`` words within a single text."""
        window_starts = ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        return (
            window_starts,
            reduce_sliding_windows(self.hashes, width, mix)[window_starts],
        )

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.text_of[selection], minlength=len(self.counts))
