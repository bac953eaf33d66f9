"""Tests for MinHash fingerprints, checked against exact Jaccard similarity."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.making import make_df
from tillstream.llm.fingerprints import DEFAULT_MINHASH, MinHash, with_fingerprints


def estimate_similarities(spark, pairs, minhash=DEFAULT_MINHASH):
    texts = make_df(spark, pairs, "one string, other string")
    fingerprints = texts.select(
        [minhash.fingerprint(col(name)).alias(name) for name in texts.columns]
    )
    return [
        row[0]
        for row in fingerprints.select(
            minhash.likeness(col("one"), col("other"))
        ).collect()
    ]


# With 6 words, densification fills nearly all bins; with 600, no bins need it.
@pytest.mark.parametrize("words", [6, 60, 600])
@pytest.mark.parametrize("bits", [1, 4, 16])
def test_similarity_estimate_is_unbiased_across_text_lengths_and_bit_widths(
    spark, words, bits
):
    def make_text(pair_id, start):
        return " ".join(f"{pair_id}-{i}" for i in range(start, start + words))

    pairs = [
        (make_text(pair_id, 0), make_text(pair_id, words // 3))
        for pair_id in range(100)
    ]
    estimates = np.array(
        estimate_similarities(spark, pairs, MinHash(128, bits, shingle_words=1))
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.025) and estimates.std() < 0.1


def test_fingerprint_ignores_case_and_whitespace_and_covers_full_text(spark):
    pairs = [
        ("One two", " one\n\tTWO "),
        (None, ""),
        ("", "a"),
        (LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ]
    assert estimate_similarities(spark, pairs) == [
        1,
        1,
        pytest.approx(0, abs=0.07),
        pytest.approx(0.5, abs=0.12),
    ]


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{i}", f"b{i}") for i in range(100)]))
        < 0.1
    )


def test_edge_case_rows_get_fixed_length_fingerprints_without_udf_or_shuffle(
    spark, capsys
):
    result = with_fingerprints(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    rows = result.select("text", "fingerprint").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(dict(rows))
    assert all(re.fullmatch("[0-9a-f]{256}", row.fingerprint) for row in rows)
    assert preserves_conflicting_columns(result)
    assert_rows_equal(with_fingerprints(make_docs_df(spark, [])), [])
    with_fingerprints(spark.range(9).selectExpr("string(id) AS text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_similarity_to_null_fingerprint_is_null(spark):
    assert_rows_equal(
        spark.range(1).select(DEFAULT_MINHASH.likeness(lit("0" * 256), lit(None))),
        [(None,)],
    )


@pytest.mark.parametrize("shape", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_minhash_parameters(shape):
    with pytest.raises(ValueError):
        MinHash(**shape)
