"""Shingle sets and the signatures used to generate candidate pairs for set similarity joins.

Shingles are hash-partitioned into segments. Two sets that differ in at most ``d`` shingles cannot differ in
``d + 1`` segments, nor by two shingles in each of half as many. A signature identifies a set's shingles within one
segment by the sum of their hashes, so removing a shingle takes a single subtraction.
(Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015.)
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Ratio between the maximum set sizes of consecutive bands.
BAND_GROWTH = Fraction(3, 2)
# Using more segments than the pigeonhole principle requires lets a set skip its high-frequency signatures.
EXTRA_SEGMENT_RATIO = Fraction(1, 8)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles of ``shingle_size`` words.

    A text with fewer words forms one shingle. Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = min(shingle_size, len(words))
    shingles = hashes[: len(words) - shingle_size + 1]
    for offset in range(1, shingle_size):
        shingles = _mix_hashes(shingles) + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class Partitioning:
    """Size bands and their segments for a Jaccard ``threshold``. Pairs are matched in the smaller set's band."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        self._largest = [1]
        while self._largest[-1] < 2**31:
            self._largest.append(math.ceil(self._largest[-1] * BAND_GROWTH))
        self.segments = [
            math.floor(size * (1 / threshold - 1) * (1 + EXTRA_SEGMENT_RATIO)) + 1
            for size in self._largest
        ]

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (band, maximum symmetric difference) for each band in which a set of ``size`` can have a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = bisect_left(self._largest, size)
        for band in range(
            bisect_left(self._largest, -(-size * numerator // denominator)), own_band
        ):
            yield band, (size + self._largest[band]) * (denominator - numerator) // (
                denominator + numerator
            )
        yield own_band, size * (denominator - numerator) // numerator

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature of each segment in the band, including empty ones, and each shingle's segment id."""
        num_segments = self.segments[band]
        signatures = _mix_hashes(
            np.arange(band << 40, (band << 40) + num_segments, dtype=np.uint64)
        ).view(np.int64)
        segment_ids = shingles % num_segments
        np.add.at(signatures, segment_ids, shingles)
        return signatures, segment_ids
