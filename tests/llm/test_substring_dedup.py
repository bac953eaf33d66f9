"""Tests for substring deduplication, checked against a brute-force lookup of all word n-grams."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_reference_words,
)
from tests.making import make_df
from tillstream.llm import queries, suffix_trees
from tillstream.llm.substring_dedup import remove_duplicate_substrings, without_repeats
from tillstream.llm.words import Words


def brute_force_dedup(rows, window):
    """Yield each row's ID, retained words, original word count, removed word count and removed spans."""
    seen_ngrams = set()
    for _, same_id_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0])), key=lambda row: row[0]
    ):
        new_ngrams = set()
        for doc_id, text in same_id_rows:
            words = split_reference_words(text)
            ngrams = [
                tuple(words[pos : pos + window])
                for pos in range(len(words) - window + 1)
            ]
            removed = {
                pos + offset
                for pos, ngram in enumerate(ngrams)
                if ngram in seen_ngrams
                for offset in range(window)
            }
            spans = [
                list(span)
                for is_removed, span in groupby(range(len(words)), removed.__contains__)
                if is_removed
            ]
            retained_words = [
                word for pos, word in enumerate(words) if pos not in removed
            ]
            yield doc_id, retained_words, len(words), len(removed), [
                (span[0], len(span)) for span in spans
            ]
            new_ngrams.update(ngrams)
        seen_ngrams |= new_ngrams


def assert_matches_brute_force(result, rows, window):
    actual = [
        (
            row.doc_id,
            split_reference_words(row.text),
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
        )
        for row in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, window), key=str)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (2, 60), (4, 9), (13, 2)]
)
def test_matches_brute_force_on_random_texts_with_frequent_duplicates(
    spark, as_if_large, window, vocabulary
):
    randrange = Random(window).randrange
    rows = [
        (randrange(150), random_text(randrange(170), randrange(60), vocabulary))
        for _ in range(200)
    ]
    result = remove_duplicate_substrings(
        make_docs_df(spark, rows).repartition(5), window, suffixes_per_group=300
    )
    assert_matches_brute_force(result, rows, window)


@pytest.mark.parametrize(
    "table_limit",
    [suffix_trees.MAX_CROWDED_PREFIXES, 0],
    ids=["prefix table", "no table"],
)
def test_keeps_common_passage_only_in_first_document(spark, monkeypatch, table_limit):
    monkeypatch.setattr(suffix_trees, "MAX_CROWDED_PREFIXES", table_limit)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {random_text(-999, 60)} {'again ' * 30} end{doc_id}",
        )
        for doc_id in range(300)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(make_docs_df(spark, rows).repartition(7), 13, 500),
        rows,
        13,
    )


def test_handles_edge_cases_and_duplicate_at_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (-5, LONG_TEXT[-200:]),
        (50, LONG_TEXT[:200]),
        (None, "same words again"),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(make_docs_df(spark, rows), "n_words"), window=3
    )
    assert_matches_brute_force(result, rows, 3)
    assert preserves_conflicting_columns(result)
    assert_rows_equal(remove_duplicate_substrings(make_docs_df(spark, [])), [])


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " Title\n\na  b\tc\nrest\n"),
        (3, "a b\nc "),
        (4, None),
        (5, "A B C"),
        (6, " "),
    ]
    docs = make_docs_df(spark, rows).selectExpr("*", "-1 AS n_words")
    expected = [
        (1, "a b c"),
        (2, " Title\n\nrest\n"),
        (4, None),
        (5, "A B C"),
        (6, " "),
    ]
    assert_rows_equal(without_repeats(docs, window=3), [(*row, -1) for row in expected])


def test_max_depth_nodes_group_identical_suffixes():
    suffixes = np.random.default_rng(0).integers(0, 3, (200, 5))
    nodes = suffix_trees.find_max_depth_nodes(suffixes)
    actual = {
        tuple(np.unique(suffixes[nodes[node]], axis=0).ravel()): len(nodes[node])
        for node in range(len(nodes))
    }
    assert actual == {
        suffix: count
        for suffix, count in Counter(map(tuple, suffixes)).items()
        if count > 1
    }


def test_extends_hot_prefixes_until_subtrees_fit_size_limit(spark):
    texts = [
        " ".join(f"of the {word}" for word in random_text(seed, 100).split())
        for seed in range(100)
    ]
    passages = make_df(
        spark, zip(map(str.encode, texts), range(100)), "passage binary, doc_id long"
    )
    hot_prefixes = suffix_trees.find_hot_prefixes(passages, depth=6, limit=500)
    suffixes, subtrees = suffix_trees.partition_suffixes(
        Words.of(to_ragged_bytes(texts)),
        6,
        hot_prefixes,
        np.repeat(np.arange(100), 295),
    )
    # The prefixes "of", "of the" and "the" each match a third of the suffixes.
    assert len(hot_prefixes) == 3 and len(suffixes) == 100 * 295
    assert max(Counter(subtrees).values()) <= 500


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.deduplicated_substrings(spark, medium_dir),
        queries.SUBSTRING_DEDUP_SQL,
        medium_dir,
    )
