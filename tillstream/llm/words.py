"""Word splitting, hashing and shingling for batches of UTF-8 texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillstream.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITE_SPACE = r"[\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Start and end offsets of each text's words in the batch's byte buffer."""

    texts: Ragged
    starts: Ragged
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Words:
        is_space = is_white_space(texts.values)
        is_boundary = np.zeros(len(is_space) + 1, bool)
        np.not_equal(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        return cls(texts, Ragged(starts, np.searchsorted(starts, texts.offsets)), ends)

    @property
    def counts(self) -> np.ndarray:
        return self.starts.lengths

    def hashes(self) -> Ragged:
        return self.starts.holding(
            hash_spans(self.texts.values, self.starts.values, self.ends)
        )

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        data = self.texts.values
        return Ragged.of_lengths(
            data[~is_white_space(data)], self.ends - self.starts.values
        ).to_binary()

    def symbols(self) -> Ragged:
        """Dictionary-encode the words as zero-based integer ids."""
        return self.starts.holding(
            self.spelled().dictionary_encode().indices.to_numpy()
        )

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray) -> Ragged:
        """Return the bytes of each word range, including trailing whitespace. Ranges may overlap."""
        word_spans = Ragged(
            self.texts.values, np.append(self.starts.values, len(self.texts.values))
        )
        return Ragged.from_binary(
            word_spans.to_binary().take(concat_ranges(start_indices, counts))
        ).regroup(lengths_to_offsets(counts))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | is_between(data, 0x09, 0x0D)


def is_between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Range-check unsigned integers (inclusive) with a single comparison; values below ``low`` wrap around."""
    return data - data.dtype.type(low) <= high - low


def ascii_lower(texts: Ragged) -> Ragged:
    is_upper = is_between(texts.values, ord("A"), ord("Z"))
    return texts.holding(texts.values + is_upper.view(np.uint8) * np.uint8(32))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Short spans take a vectorized path, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.view(np.uint64) * _MIX_1
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def window_starts(items: Ragged, width: int) -> Ragged:
    """Return the start indices in ``items.values`` of each row's sliding windows of size ``width``."""
    counts = np.maximum(items.lengths - width + 1, 0)
    return Ragged.of_lengths(concat_ranges(items.starts, counts), counts)


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Hash every sliding window of ``width`` consecutive hashes in each row."""
    combined = hashes.values.copy()
    for step in range(1, width):
        combined *= _GOLDEN
        combined[:-step] += hashes.values[step:]
    starts = window_starts(hashes, width)
    return starts.holding(mix64(combined[starts.values]))


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle; a text with no words yields none.
    """
    hashes = Words.of(ascii_lower(texts)).hashes()
    pad_lengths = np.where(hashes.lengths > 0, np.maximum(width - hashes.lengths, 0), 0)
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], pad_lengths), 0)
    return window_hashes(
        Ragged.of_lengths(padded, hashes.lengths + pad_lengths), width
    ).distinct()
