"""Tests for batched word splitting and hashing against a pure Python reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_ragged_bytes, split_reference_words
from tillstream.llm.words import Words, shingle_sets

TEXTS = st.lists(
    st.text("aAb \n\t\x00é ", max_size=30) | st.text("ab", min_size=6, max_size=40),
    max_size=8,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_map_one_to_one_to_hashes_and_symbols(texts):
    words = Words.of(to_ragged_bytes(texts))
    expected = [word for text in texts for word in split_reference_words(text)]
    assert words.counts.tolist() == [len(split_reference_words(text)) for text in texts]
    assert words.spelled().to_pylist() == expected
    for codes in (words.hashes().values, words.symbols().values):
        assert len(set(codes)) == len(set(expected)) == len(set(zip(codes, expected)))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingle_set_intersections_match_word_ngram_reference(texts, width):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    expected = [
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        for words in word_lists
    ]
    actual = shingle_sets(to_ragged_bytes(texts), width)
    for i, left in enumerate(expected):
        for j, right in enumerate(expected):
            assert len(np.intersect1d(actual[i], actual[j])) == len(left & right - {()})
