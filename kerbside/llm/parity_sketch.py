"""Parity sketches of word shingle sets, and join keys of which similar sets are guaranteed to share at least one.

Each shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are XORed, so their Hamming
distance is at most the size of the sets' symmetric difference.

A set's *slack* is the maximum number of shingles by which it can differ from a similar set. Each byte of a sketch is
a block, and a differing shingle affects one block, so by the pigeonhole principle any ``slack + 1`` blocks include
one that is identical in both. If all sets use the same block ordering, two similar sets also share one of their
*first* ``slack + 1`` blocks (prefix filtering). Blocks are ordered rarest first, which keeps empty blocks and
boilerplate out of the join. A block's join key is 64 additional parity bits: the XOR of its shingles' hashes.

Sketch length depends on set size, bucketed into power-of-two bands. A set is sketched for its own band and for each
higher band that could contain a similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.batches import lengths_to_offsets, concat_ranges
from kerbside.llm.words import HashedWords

# Number of shared hash counters used to estimate shingle frequencies.
NUM_COUNTERS = 1 << 21

SKETCH_SCHEMA = (
    "size bigint, digest binary, band int, sketch array<bigint>, keys array<bigint>"
)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their ``shingle_words``-word shingle sets is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def slack(self, size: int) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def allows(self, difference, total_size):
        """Check if sets of combined size ``total_size`` can differ by this much. Accepts numbers, arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def overlap(self, left_text: str, right_text: str) -> tuple[int, int]:
        """Return the exact intersection and union sizes of the shingle sets, comparing words instead of hashes."""
        sets = []
        for words in (
            text.encode().lower().split() for text in (left_text, right_text)
        ):
            sets.append(
                set(
                    zip(
                        *(
                            words[offset:]
                            for offset in range(min(self.shingle_words, len(words)))
                        )
                    )
                )
            )
        intersection_size = len(sets[0] & sets[1])
        return intersection_size, len(sets[0]) + len(sets[1]) - intersection_size

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = HashedWords(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        widths = np.clip(lengths, 1, self.shingle_words)
        counts = lengths - widths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.digests(starts, starts + np.repeat(widths, counts))
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            sorted_hashes = np.sort(hashes[start:stop])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def sketches(self, texts: pa.Array, rarity: np.ndarray) -> list:
        """Return the text index and ``SKETCH_SCHEMA`` columns for each text and band, with keys sorted rarest first."""
        rows = []
        for index, shingles in enumerate(self.shingle_sets(texts)):
            size = len(shingles)
            digest = xxhash.xxh3_128_digest(shingles)
            weights = rarity[get_counter_indices(shingles)]
            slack = self.slack(size)
            for band in range(size.bit_length(), (size + slack).bit_length() + 1):
                num_blocks = 8 * (self.slack(1 << band) // 4 + 1)
                bits = ((shingles >> 32) * np.uint64(8 * num_blocks) >> 32).view(
                    np.int64
                )
                sketch = np.packbits(
                    np.bincount(bits, minlength=8 * num_blocks).astype(np.uint8) & 1
                ).view(np.int64)
                keys = np.arange(band << 32, (band << 32) + num_blocks)
                np.bitwise_xor.at(keys, bits >> 3, shingles.view(np.int64))
                rarest_blocks = np.argsort(
                    -np.bincount(bits >> 3, weights, num_blocks), kind="stable"
                )[: slack + 1]
                rows.append((index, size, digest, band, sketch, keys[rarest_blocks]))
        return list(zip(*rows, strict=True))


def get_counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 8 & NUM_COUNTERS - 1).view(np.int64)


def compute_rarity_weights(counts: np.ndarray) -> np.ndarray:
    """Return an integer weight per counter that decreases as its count rises above the noise floor."""
    median = np.median(counts)
    return np.ceil(
        60_000 / np.maximum(counts - median - 3 * np.sqrt(median), 1)
    ).astype(np.uint16)
