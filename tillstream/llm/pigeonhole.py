"""Partition-based signatures for an exact set similarity join (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most H tokens. Tokens are hashed into segments, and each set allocates a probe
budget of H + 1 units across its segments: one unit matches sets with an identical segment, and a second matches
those whose segment has one token more or fewer. By the pigeonhole principle, any unmatched set differs in more
than H tokens. The segment count depends on the size band, and each pair is compared in the band of its smaller set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillstream.llm.ragged import Ragged
from tillstream.llm.words import mix64

_FIRST_BAND_TOP, _LARGEST_SET = 8, 2**31
_BAND_GROWTH = Fraction(3, 2)


@dataclass(frozen=True)
class Segmentation:
    """Sets partitioned into segments.

    Each set has one partitioning for its own size band, and one for the band below if that may contain similar sets.

    Attributes:
        by_set: for each set, the band of each of its partitionings, starting with its own band.
        tokens: for each partitioning, the tokens of its set.
        signatures: for each partitioning, the signature of each segment: a constant plus the sum of its tokens.
        slots: for each value in ``tokens``, the index of its segment in the flattened signatures.
    """

    by_set: Ragged
    tokens: Ragged
    signatures: Ragged
    slots: np.ndarray

    @property
    def is_own_band(self) -> np.ndarray:
        return self.by_set.positions() == 0

    def deletions(self) -> Ragged:
        """Return, for each partitioning and token, the signature of the token's segment with that token removed."""
        return self.tokens.holding(
            self.signatures.values[self.slots] - self.tokens.values
        )


class PigeonholeScheme:
    """Computes size bands, segments and bounds for a Jaccard threshold using exact arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._shared = ratio.numerator
        self._whole = ratio.denominator
        upper_bounds = [_FIRST_BAND_TOP]
        while upper_bounds[-1] < _LARGEST_SET:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / ratio))
            )
        self._tops = np.array(upper_bounds)

    def is_similar(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray | int
    ) -> np.ndarray:
        return overlaps * self._whole >= (sizes + other_sizes - overlaps) * self._shared

    def bands(self, sizes: np.ndarray) -> Ragged:
        """Return the size bands in which each set is partitioned. Empty sets have none."""
        own_bands = np.searchsorted(self._tops, sizes)
        min_bands = np.searchsorted(self._tops, -(-sizes * self._shared // self._whole))
        counts = np.where(sizes > 0, own_bands - min_bands + 1, 0)
        by_set = Ragged.of_lengths(np.repeat(own_bands, counts), counts)
        return by_set.holding(by_set.values - by_set.positions())

    def cut(self, sets: Ragged) -> Segmentation:
        by_set = self.bands(sets.lengths)
        tokens = sets.take(by_set.row_numbers())
        segment_counts = self._segments(by_set.values)
        band_prefixes = Ragged.of_lengths(
            np.repeat(by_set.values << 40, segment_counts), segment_counts
        )
        signatures = band_prefixes.holding(
            mix64(band_prefixes.values + band_prefixes.positions())
        )
        segment_indices = (tokens.values >> 32) * tokens.spread(
            segment_counts.view(np.uint64)
        ) >> 32
        slots = tokens.spread(signatures.starts) + segment_indices.view(np.int64)
        np.add.at(signatures.values, slots, tokens.values)
        return Segmentation(by_set, tokens, signatures, slots)

    def fewest_equal_segments(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of segments a set shares with any similar set compared in the given band."""
        return self._segments(bands) - self._reach(np.minimum(sizes, self._tops[bands]))

    def units(self, segmentation: Segmentation) -> np.ndarray:
        """Return the probe budget each partitioning needs to find all similar sets of equal or smaller size."""
        sizes = segmentation.tokens.lengths
        combined_sizes = sizes + np.minimum(
            sizes, self._tops[segmentation.by_set.values]
        )
        return (
            combined_sizes
            * (self._whole - self._shared)
            // (self._whole + self._shared)
            + 1
        )

    def _reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of tokens by which a set can differ from a similar set of any size."""
        return sizes * (self._whole - self._shared) // self._shared

    def _segments(self, bands: np.ndarray) -> np.ndarray:
        """Return the segment count for each band.

        Includes a 20% margin so that a few empty or boilerplate segments do not cause false positives.
        """
        return self._reach(self._tops[bands]) * 6 // 5 + 1
