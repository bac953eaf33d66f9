"""Document fingerprints using one-permutation MinHash, with only built-in column functions and no shuffle.

Each shingle is hashed once. The high bits of the hash select a bin, which keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification", 2017). Only a few low bits of each bin are stored, and the
similarity estimate corrects for the resulting random collisions (Li and Koenig, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillstream.llm.words import WHITE_SPACE

_WORD_BITS, _WORD_DIGITS = 32, 8
_HASHED_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. Fingerprints are comparable only if computed with the same parameters.

    Attributes:
        bins: number of bins, a power of two of at least 32. Estimation error scales as 1 / sqrt(bins).
        bits: number of bits stored per bin: 1, 2, 4, 8 or 16.
        shingle_words: number of consecutive lowercased words per shingle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, at least 32")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a shingle needs a word"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string.

        A text with fewer than ``shingle_words`` words is treated as a single shingle. Null, empty and
        blank texts therefore share one fingerprint, which is dissimilar to that of any other text.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), WHITE_SPACE), "")
        steps = self._sorted_hashes, self._bin_minima, self._densify, self._pack
        return reduce(_evaluate_once, steps, words)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def xor_words(start: Column) -> Column:
            words = (
                conv(substring(side, start, _WORD_DIGITS), 16, 10).cast("long")
                for side in (left, right)
            )
            return reduce(Column.bitwiseXOR, words)

        def count_mismatches(acc: Column, word: Column) -> Column:
            mismatch_bits = reduce(
                Column.bitwiseOR,
                (shiftright(word, shift) for shift in range(self.bits)),
            )
            return acc + bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(_WORD_DIGITS))
        mismatches = aggregate(transform(starts, xor_words), lit(0), count_mismatches)
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(similarity < 0, 0.0).otherwise(similarity)

    def _bin_of(self, hash_value: Column) -> Column:
        """Return the bin index of a hash. Indices increase with the signed hash value."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _sorted_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return sort_array(
            transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
            )
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash, which is its first because ``hashes`` is sorted."""
        shift = 65 - self.bins.bit_length()

        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return (index == 0) | (
                shiftrightunsigned(hash_value.bitwiseXOR(get(hashes, index - 1)), shift)
                != 0
            )

        return _evaluate_once(
            F.filter(hashes, is_first_in_bin),
            lambda mins: map_from_arrays(transform(mins, self._bin_of), mins),
        )

    def _densify(self, bin_minima: Column) -> Column:
        """Return a value for every bin. If the hashed probes all miss, fall back to probing all bins in hash order."""

        def get_bin_value(bin_id: Column) -> Column:
            probes = (
                pmod(F.hash(bin_id, lit(attempt)), lit(self.bins))
                for attempt in range(_HASHED_PROBES)
            )
            probe_ranks = transform(
                map_keys(bin_minima),
                lambda other: xxhash64(bin_id, other)
                .bitwiseAND(-self.bins)
                .bitwiseOR(other),
            )
            fallback_bin = array_min(probe_ranks).bitwiseAND(self.bins - 1).cast("int")
            min_hash = coalesce(
                *(
                    try_element_at(bin_minima, probe)
                    for probe in (bin_id, *probes, fallback_bin)
                )
            )
            # Rehash with the bin index, or bins that copy the same hash would store the same bits and collide together.
            return xxhash64(min_hash, bin_id)

        return transform(sequence(lit(0), lit(self.bins - 1)), get_bin_value)

    def _pack(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(start: Column) -> Column:
            low_bits = (
                get(values, start + offset).bitwiseAND(2**self.bits - 1)
                for offset in range(bins_per_word)
            )
            word = reduce(
                lambda acc, x: shiftleft(acc, self.bits).bitwiseOR(x), low_bits
            )
            return lpad(F.hex(word), _WORD_DIGITS, "0")

        starts = sequence(lit(0), lit(self.bins - 1), lit(bins_per_word))
        return lower(array_join(transform(starts, encode_word), ""))


DEFAULT_MINHASH = MinHash()


def with_fingerprints(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column. It depends only on the text, so duplicate texts get identical fingerprints."""
    return docs.withColumn(output_col, minhash.fingerprint(col(text_col)))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(value)``, evaluating ``value`` once rather than per element of a higher-order function."""
    return transform(array(value), use)[0]
