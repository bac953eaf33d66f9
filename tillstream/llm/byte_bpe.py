"""Byte-level BPE backed by a SentencePiece model built directly from a file of token ranks.

SentencePiece merges the adjacent pair whose concatenation scores highest, leftmost first. With one character
per byte, negated ranks as scores and no normalization, this is equivalent to rank-based byte-level BPE.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillstream.llm.frames import with_struct_fields
from tillstream.llm.ragged import Ragged, lengths_to_offsets
from tillstream.llm.tasks import make_binary_udf, prepare_session, text_bytes
from tillstream.llm.tokenizing import ID_TYPE, WordCache, read_vocabulary

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, symbols and whitespace.
PRE_TOKENIZER_REGEX = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b, a letter with no special meaning in SentencePiece.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary mapping tokens to ranks. A token's ID is its rank."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("two tokens have the same rank")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in read_vocabulary(spark, path).splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def serialize(self) -> bytes:
        """Serialize to a SentencePiece model: the required ``<unk>`` piece followed by every non-empty token."""
        unk_piece = _encode_protobuf_field(
            _PIECE_TEXT, b"<unk>"
        ) + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        pieces = (
            _encode_protobuf_field(_PIECE_TEXT, piece.encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
            for piece, rank in self._rank_of_piece.items()
        )
        normalizer_flags = (
            _encode_protobuf_field(flag, 0)
            for flag in (_DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES)
        )
        return (
            b"".join(
                _encode_protobuf_field(_PIECES, piece) for piece in (unk_piece, *pieces)
            )
            + _encode_protobuf_field(
                _TRAINER, _encode_protobuf_field(_MODEL_TYPE, _TYPE_BPE)
            )
            + _encode_protobuf_field(
                _NORMALIZER,
                _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
                + b"".join(normalizer_flags),
            )
        )

    def encode_words(self, words: list[bytes]) -> Ragged:
        """Encode each word as token IDs. A pre-token in the vocabulary is kept intact, even if no merges produce it."""
        pretokens = [
            PRE_TOKENIZER_REGEX.findall(word.decode(errors="surrogateescape"))
            for word in words
        ]
        pieces = [
            _token_to_piece(token.encode(errors="surrogateescape"))
            for token in chain.from_iterable(pretokens)
        ]
        rank_by_piece = self._rank_of_piece
        rank_by_piece_id = [None, *self._rank_of_piece.values()]
        encoded = [
            (
                [rank_by_piece[piece]]
                if piece in rank_by_piece
                else [rank_by_piece_id[piece_id] for piece_id in piece_ids]
            )
            for piece, piece_ids in zip(
                pieces, self._processor.encode(pieces, num_threads=1)
            )
        ]
        ids_by_pretoken = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE), list(map(len, encoded))
        )
        return ids_by_pretoken.regroup(lengths_to_offsets(list(map(len, pretokens))))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token IDs to bytes."""
        tokens = self._token_of_rank.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return Ragged.from_binary(tokens).regroup(ids.offsets)

    @cached_property
    def _rank_of_piece(self) -> dict[str, int]:
        return {
            _token_to_piece(token): rank for token, rank in self.ranks.items() if token
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialize())

    @cached_property
    def _token_of_rank(self) -> pa.Array:
        """The model's pieces mapped back to bytes, indexed by rank."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
        }
        tokens = {
            rank: piece.translate(char_to_byte).encode("latin-1")
            for piece, rank in self._rank_of_piece.items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, decode_too: bool = False
) -> DataFrame:
    """Tokenize each row's full text independently into an ``ids`` column. Null or empty text yields no IDs.

    If ``decode_too`` is set, the same pass also adds a ``decoded`` column matching the output of ``decode_ids``.
    """
    vocab_copy = ByteBpe(vocabulary.ranks)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (vocab_copy, WordCache(vocab_copy.encode_words))
    )

    def bpe_encode(texts: Ragged) -> pa.Array:
        decoder, encoder = broadcast_tokenizer.value
        ids = encoder.encode(texts)
        decoded = {"decoded": decoder.decode(ids).to_binary()} if decode_too else {}
        return pa.record_batch(
            {"ids": ids.holding(ids.values.view(np.int32)).to_lists(), **decoded}
        ).to_struct_array()

    schema = "ids array<int>, decoded binary" if decode_too else "ids array<int>"
    return with_struct_fields(
        docs, make_binary_udf(docs.sparkSession, bpe_encode, schema)(text_bytes())
    )


def decode_ids(
    df: DataFrame,
    vocabulary: ByteBpe,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with each array of token IDs decoded to bytes. A null yields no bytes; an unknown ID fails the job.

    The output is binary because a token sequence may end partway through a multi-byte character.
    """
    prepare_session(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary.ranks))

    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            Ragged.from_lists(id_lists.slice(start, _ROWS_PER_BATCH))
            for start in range(0, len(id_lists), _ROWS_PER_BATCH)
        )
        return pa.chunked_array(
            [broadcast_vocab.value.decode(batch).to_binary() for batch in batches],
            pa.binary(),
        ).combine_chunks()

    return df.withColumn(output_col, bpe_decode(ids_col))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
