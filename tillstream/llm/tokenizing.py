"""Tokenize full texts with a per-worker cache, so each distinct word is encoded only once.

Token ids are stored as binary values of little-endian uint32, the format that trainers memory-map.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from tillstream.llm.ragged import Ragged
from tillstream.llm.tasks import make_binary_udf, text_bytes
from tillstream.llm.words import hash_spans, is_between, is_white_space
from tillstream.sources.folders import Folder

ID_TYPE, ID_BYTES = "<u4", 4

# A full word cache uses about 110 MB per worker.
_SLOT_BITS = 23
_SHELF_ROWS = 2_000_000
_SHELF_BYTES = 32 << 20
_WORDS_PER_CALL = 200
# Texts are split wherever a space follows punctuation, so no word can contain this separator.
_SEPARATOR = "| |"
_PROBE_TEXT = "It's 42.\n\nTwo  words,\tthen é   more! a.m., so#1\nend "


class WordCache:
    """Encodes texts word by word with caching. Words include leading whitespace but not trailing punctuation.

    The result matches encoding the full text, provided the tokenizer never merges a visible character with
    the following whitespace, or a letter with the following punctuation.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Ragged]):
        self._encode_words = encode_words

    @cached_property
    def _memory(self) -> _VectorizedHashCache:
        return _VectorizedHashCache()

    def encode(self, texts: Ragged, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, appending ``end_id`` if given."""
        boundaries = _word_boundaries(texts)
        dict_encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids_by_word = Ragged.from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = ids_by_word.regroup(np.searchsorted(boundaries, texts.offsets)).view(
            ID_TYPE
        )
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached_ids = self._memory.get(words)
        if not cached_ids.null_count:
            return cached_ids
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        ).to_binary()
        if not self._memory.put(new_words, new_ids):
            del self._memory
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)


class _ByteStringBuffer:
    """Fixed-capacity, append-only buffer of byte strings. Row 0 is the empty string."""

    def __init__(self) -> None:
        self.rows = 1
        self._data = np.empty(_SHELF_BYTES, np.uint8)
        self._offsets = np.zeros(_SHELF_ROWS + 1, np.int32)

    def append(self, strings: Ragged) -> bool:
        """Append the strings, or return False if they would exceed the capacity."""
        used_bytes = int(self._offsets[self.rows])
        if (
            self.rows + len(strings) > _SHELF_ROWS
            or used_bytes + len(strings.values) > _SHELF_BYTES
        ):
            return False
        self._data[used_bytes : used_bytes + len(strings.values)] = strings.values
        self._offsets[self.rows : self.rows + len(strings) + 1] = (
            used_bytes + strings.offsets
        )
        self.rows += len(strings)
        return True

    def take(self, rows: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers).take(rows)


class _VectorizedHashCache:
    """Vectorized byte string cache using a fifth of a dict's memory. A hash collision evicts the earlier key."""

    def __init__(self) -> None:
        self._keys = _ByteStringBuffer()
        self._values = _ByteStringBuffer()
        self._row_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, or null on a cache miss."""
        rows = self._row_in_slot[self._slots(Ragged.from_binary(keys))]
        return self._values.take(
            pc.if_else(pc.equal(self._keys.take(rows), keys), rows, None)
        )

    def put(self, keys: pa.Array, values: pa.Array) -> bool:
        """Insert the entries. Return False if they do not fit, in which case the cache must be discarded."""
        key_bytes = Ragged.from_binary(keys)
        first_row = self._keys.rows
        self._row_in_slot[self._slots(key_bytes)] = np.arange(
            first_row, first_row + len(key_bytes)
        )
        return self._keys.append(key_bytes) and self._values.append(
            Ragged.from_binary(values)
        )

    @staticmethod
    def _slots(keys: Ragged) -> np.ndarray:
        return hash_spans(keys.values, keys.starts, keys.offsets[1:]) >> (
            64 - _SLOT_BITS
        )


class _JsonTokenizer:
    """Batch-encodes words using a ``tokenizers`` JSON definition."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )

    def __call__(self, words: list[bytes]) -> Ragged:
        separator = _SEPARATOR.encode()
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self.encode(
            [
                separator.join([*batch, b""]).decode(errors="replace")
                for batch in batches
            ]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return Ragged.of_lengths(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text from a local path or a URI on any file system Spark supports."""
    folder, _, filename = (
        path if "://" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return Folder(spark, folder).read_text(filename)


def load_tokenizer(spark: SparkSession, path: str) -> WordCache:
    """Load a ``tokenizers`` JSON file. Its content is shipped to executors, so they need no access to the file.

    No special tokens are added, and special token strings in the input are encoded as plain text, so a document
    cannot inject one. Raises ``ValueError`` if word-by-word and full-text encoding differ on a probe text.
    """
    definition = read_vocabulary(spark, path)
    probe_tokenizer = _JsonTokenizer(definition)
    word_by_word_ids = (
        WordCache(probe_tokenizer)
        .encode(Ragged.from_binary(pa.array([_PROBE_TEXT])))
        .values
    )
    if not np.array_equal(word_by_word_ids, probe_tokenizer.encode([_PROBE_TEXT])):
        raise ValueError(f"the tokenizer in {path} does not encode words independently")
    return WordCache(_JsonTokenizer(definition))


def with_token_ids(
    docs: DataFrame, tokenizer: WordCache, end_id: int | None = None
) -> DataFrame:
    """Add a binary ``ids`` column of token ids, followed by ``end_id`` if given. Null text is treated as empty."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def token_ids(texts: Ragged) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts, end_id).to_binary()

    return docs.withColumn(
        "ids", make_binary_udf(docs.sparkSession, token_ids, "binary")(text_bytes())
    )


def _word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits occur at text boundaries, at whitespace after a known non-whitespace character, and at common
    punctuation after an ASCII letter.
    """
    data = texts.values
    after_visible = np.zeros(len(data) + 1, bool)
    after_visible[1:] = is_between(data, ord("!"), ord("~"))
    # Lead bytes of two- and three-byte UTF-8 ranges that contain no Unicode whitespace.
    after_visible[2:] |= is_between(data[:-1], 0xC3, 0xDF)
    after_visible[3:] |= is_between(data[:-2], 0xE4, 0xEE) | (data[:-2] == 0xE0)
    is_boundary = after_visible & np.append(is_white_space(data), False)
    is_punctuation = is_between(data, ord("!"), ord(".")) & (data != ord("'"))
    is_boundary[1:-1] |= (
        is_between(data[:-1] | 0x20, ord("a"), ord("z")) & is_punctuation[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
