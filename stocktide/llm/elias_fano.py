"""Elias-Fano encoding of sorted integers: about 2 + log2(max / count) bits per value, searchable without decoding."""

from __future__ import annotations

import numpy as np

from stocktide.llm.arrays import bisect


class EliasFano:
    """An encoded sequence backed by a single array of 64-bit words, which may be memory-mapped.

    Layout: the bit width and word count of the low part, the low bits of each value, then the high bits in unary.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._width, num_low_words = words[:2].tolist()
        self._low = words[2 : 2 + num_low_words]
        self._high = words[2 + num_low_words :]
        popcounts = np.bitwise_count(self._high).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty array of non-negative, non-decreasing values."""
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        indexes = np.arange(len(values))
        low = _scatter_bits(values & (1 << width) - 1, indexes * width)
        high = _scatter_bits(np.ones_like(values), (values >> width) + indexes + 1)
        return cls(np.concatenate((np.array([width, len(low)], np.uint64), low, high)))

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._ones_before, indexes, "right") - 1
        position = 64 * word_idx + _select_set_bit(
            self._high[word_idx], indexes - self._ones_before[word_idx]
        )
        return (position - indexes - 1) << self._width | self._low_bits(indexes)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        # The last word is all zeros, so it acts as a sentinel for every bucket beyond the largest value.
        buckets = np.minimum(values >> self._width, self._zeros_before[-1])
        lows = values & (1 << self._width) - 1
        start = self._bucket_start(buckets)
        end = self._bucket_start(buckets + 1)
        indexes = bisect(self._low_bits, lows, start, end)
        is_match = indexes < end
        is_match[is_match] = self._low_bits(indexes[is_match]) == lows[is_match]
        return indexes, is_match

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's start index, i.e. the number of elements with smaller high bits."""
        word_idx = np.searchsorted(self._zeros_before, buckets, "right") - 1
        return (
            64 * word_idx
            + _select_set_bit(
                ~self._high[word_idx], buckets - self._zeros_before[word_idx]
            )
            - buckets
        )

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        positions = indexes * self._width
        word_idx = positions >> 6
        shift = (positions & 63).astype(np.uint64)
        bits = self._low[word_idx] >> shift | self._low[word_idx + 1] << 1 << (
            63 - shift
        )
        return bits.view(np.int64) & (1 << self._width) - 1


def _scatter_bits(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build a bit vector with `values` at ascending bit `positions`, plus one trailing padding word."""
    values = values.astype(np.uint64)
    word_idx = positions >> 6
    shift = (positions & 63).astype(np.uint64)
    words = np.zeros(word_idx[-1] + 2, np.uint64)
    np.add.at(words, word_idx, values << shift)
    np.add.at(words, word_idx + 1, values >> 1 >> (63 - shift))
    return words


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given 0-based rank in each word, counting from the lowest bit."""
    positions = np.zeros(len(words), np.uint8)
    ranks = ranks.astype(np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        ones_below = np.bitwise_count(words << (64 - step - positions))
        positions += (ones_below <= ranks) * np.uint8(step)
    return positions
