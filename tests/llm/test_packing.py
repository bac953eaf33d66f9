"""Tests for document chunking and sequence packing."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, fetch_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    preserves_conflicting_columns,
    reference_token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)
from tillstream.llm.tokenizing import load_tokenizer


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) rows, asserting that chunks are contiguous."""
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids("word_bpe_49k.json", [text for _, text in rows], end=[1]),
    ):
        for start in range(0, len(ids), capacity):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def test_replaces_shortest_chunk_with_better_fitting_pair():
    # Greedy packing alone gives 5+4, 4+3+2 and 2.
    lengths = [5, 4, 4, 3, 2, 2]
    assert get_sequence_lengths(zip(*best_two_fit(lengths, 10), lengths)) == [10, 10]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None)
def test_packs_every_item_and_leaves_no_mergeable_bins(lengths):
    bin_loads = get_sequence_lengths(zip(*best_two_fit(lengths, 30), lengths))
    assert sum(bin_loads) == sum(lengths) and all(load <= 30 for load in bin_loads)
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 30


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="every length"):
        best_two_fit([5, length], 10)


def test_edge_case_rows_are_chunked_packed_and_assembled_without_token_loss(spark):
    tokenizer = load_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
    rows = [*EDGE_CASE_ROWS, (30, "a " * 499), (31, "a " * 500)]
    chunks = chunk_documents(
        with_conflicting_columns(make_docs_df(spark, rows), "ids", "length"),
        tokenizer,
        500,
        end_id=1,
    )
    packed = pack_chunks(
        with_conflicting_columns(chunks, "offset"), 500, pieces_per_shard=1000
    )
    assert_rows_equal(packed.select(chunks.columns), expected_pieces(rows, 500))
    assert (
        max(
            get_sequence_lengths(
                packed.select("sequence_id", "offset", "length").collect()
            )
        )
        == 500
    )
    assert preserves_conflicting_columns(packed)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )
    assert_rows_equal(
        pack_chunks(
            chunk_documents(make_docs_df(spark, []), tokenizer, 500, end_id=1), 500
        ),
        [],
    )


def test_duplicate_rows_spread_across_shards_wasting_under_one_sequence_each(spark):
    packed = pack_chunks(
        spark.range(4000).selectExpr("7 AS doc_id", "5 AS length"),
        100,
        pieces_per_shard=500,
    )
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert (
        len({row.sequence_id % 8 for row in placements}) == 8
        and len(get_sequence_lengths(placements)) < 200 + 8
    )


def test_packing_query_is_within_one_sequence_of_optimal(spark, medium_dir):
    packed = queries.packed_sequences(spark, medium_dir)
    chunks = expected_pieces(
        fetch_rows(medium_dir, "SELECT doc_id, text FROM documents"), 4096
    )
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    sequence_lengths = get_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect()
    )
    assert (
        max(sequence_lengths) == 4096
        and len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
    )
