"""Tests for byte-level BPE, the range coder and token files, using reference tokenizers and round trips."""

import base64
import json
import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    preserves_conflicting_columns,
    reference_token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.making import make_df
from tillstream.llm import queries, tokenizing
from tillstream.llm.byte_bpe import (
    PRE_TOKENIZER_REGEX,
    ByteBpe,
    decode_ids,
    encode_texts,
)
from tillstream.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokenizing import WordCache, load_tokenizer

_PARTS = [*"  \n\n\t\r\x0b\x1c\x85\xa0 　aAé́Σİ漢あक😀1²|.,-!"]
_PARTS += ["'s", "'ll", "the", "| |", "<|endoftext|>"]
TRICKY_TEXTS = [
    "".join(Random(seed).choices(_PARTS, k=seed % 30)) for seed in range(3000)
]


def tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = Path(tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name,
        pat_str=PRE_TOKENIZER_REGEX.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def as_lists(ids):
    return [ids[row].tolist() for row in range(len(ids))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("room", [100, 1_000_000])
def test_word_cache_encoding_matches_full_text_encoding(spark, monkeypatch, name, room):
    monkeypatch.setattr(tokenizing, "_SHELF_ROWS", room)
    cache = load_tokenizer(spark, tokenizer_path(name))
    expected = reference_token_ids(name, TRICKY_TEXTS, end=[7])
    for _ in range(2):
        assert (
            as_lists(cache.encode(to_ragged_bytes(TRICKY_TEXTS), end_id=7)) == expected
        )


def test_load_tokenizer_rejects_position_dependent_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(spark, str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_serialized_model_matches_tiktoken_and_decodes_losslessly(spark, name):
    vocabulary = ByteBpe.load(spark, tokenizer_path(name))
    texts = to_ragged_bytes(TRICKY_TEXTS)
    ids = WordCache(vocabulary.encode_words).encode(texts)
    assert as_lists(ids) == list(
        map(tiktoken_encoding(name).encode_ordinary, TRICKY_TEXTS)
    )
    assert vocabulary.decode(ids).to_binary() == texts.to_binary()
    assert (
        SentencePieceProcessor(model_proto=vocabulary.serialize()).get_score(301)
        == -300
    )


def test_token_unreachable_by_merges_matches_only_whole_pre_token():
    vocabulary = ByteBpe({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    assert as_lists(vocabulary.encode_words([b"abc", b"abcd", b"\xff"])) == [
        [256],
        list(b"abcd"),
        [255],
    ]


def test_bpe_round_trips_edge_case_rows(spark):
    vocabulary = ByteBpe.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    encoding = tiktoken_encoding()
    docs_df = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_ROWS), "ids", "decoded"
    )
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)
    assert preserves_conflicting_columns(result_df)
    assert_rows_equal(
        decode_ids(encode_texts(make_docs_df(spark, []), vocabulary), vocabulary), []
    )
    assert_rows_equal(
        decode_ids(make_df(spark, [(None,)], "ids array<int>"), vocabulary),
        [(None, b"")],
    )


def test_bpe_round_trip_query_matches_reference_digests(spark, small_dir):
    encoding, expected = tiktoken_encoding(), []
    for doc_id, text in fetch_rows(small_dir, "SELECT doc_id, text FROM documents"):
        ids = encoding.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 300_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, MAX_ALPHABET])
def test_range_coder_round_trips_ids(count, alphabet):
    ids = (alphabet - np.random.default_rng(count).zipf(1.3, count)) % alphabet
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 16, (2, 100_000))

    def bits_per_group(*columns):
        return 8 * len(encode_block(np.column_stack(columns).ravel())) / len(first)

    # An order-0 model needs 4, 10 and 16.8 bits; with higher-order contexts, a group's last id costs almost no bits.
    assert bits_per_group(first * 3000) < 4.4
    assert bits_per_group(first, 16 + first) < 6.5
    assert bits_per_group(first, 16 + second, 32 + (first + second) % 16) < 13


def test_decode_block_detects_truncation_and_bit_flips():
    block = encode_block(np.arange(40))
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_encode_block_rejects_out_of_range_id():
    with pytest.raises(ValueError, match="ids must be"):
        encode_block(np.array([MAX_ALPHABET]))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_token_files_contain_all_rows_sorted_by_doc_id(spark, configure, output, rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer = load_tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    write_token_files(
        with_conflicting_columns(make_docs_df(spark, rows), "start"),
        output,
        tokenizer,
        9,
        block_tokens=4,
    )
    stored_rows = sorted(
        read_token_files(spark, output).collect(), key=lambda row: row.start
    )

    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows), initial=0)
    )[:-1]
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is not None, id_)
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids("byte_bpe_50k.json", [row[1] for row in rows], end=[9]),
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_token_file_index_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *fetch_rows(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    ids = [
        np.array(row, "<u4")
        for row in reference_token_ids("byte_bpe_50k.json", texts, end=[0])
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows_equal(queries.token_file_index(spark, small_dir), expected)
