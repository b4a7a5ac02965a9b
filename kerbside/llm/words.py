"""Hash words, and any span of words in constant time. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kerbside.llm.batches import flatten_bytes, lengths_to_offsets

# Must be odd so that its powers are invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
# Bit masks selecting the first n bytes of a little-endian integer, for n from 0 to 8.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords:
    """Word hashes indexed consecutively across strings. ``offsets`` holds the index of each string's first word."""

    def __init__(self, strings: pa.Array) -> None:
        utf8, offsets = flatten_bytes(strings)
        starts, stops = find_word_bounds(utf8, offsets)
        self.offsets = np.searchsorted(starts, offsets)
        hashes = _hash_words(utf8, starts, stops)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each word span ``[start, stop)``."""
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]


def find_word_bounds(
    utf8: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end byte offsets, for strings that begin at ``offsets``."""
    in_word = (utf8 != ord(" ")) & ((utf8 < ord("\t")) | (utf8 > ord("\r")))
    continues_word = np.zeros(len(utf8) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(utf8: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word."""
    uint64_view = np.ndarray(len(utf8) + 1, "<u8", np.pad(utf8, (0, 8)), strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _mix64(
            (uint64_view[positions] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _BASE
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    chunk_offsets = lengths_to_offsets(extra_chunks)
    positions = np.repeat(
        starts[long_words] - 8 * chunk_offsets[:-1], extra_chunks
    ) + 8 * np.arange(1, chunk_offsets[-1] + 1)
    hashes[long_words] += np.add.reduceat(
        hash_chunks(positions, np.repeat(stops[long_words], extra_chunks) - positions),
        chunk_offsets[:-1],
    )
    return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014) in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
