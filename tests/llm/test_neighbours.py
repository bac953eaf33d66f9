"""Tests for nearest-neighbour search over one-bit quantized vectors, checked against exact inner products."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, fetch_rows
from tests.llm.corpora import with_conflicting_columns
from tests.making import make_df
from tillstream.llm import queries
from tillstream.llm.neighbours import (
    InnerProductEstimator,
    Quantizer,
    build_index,
    fit_centres,
    recall,
    search,
)


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(rows, query_ids, k):
    for query_id, query in (row for row in rows if row[0] in query_ids):
        ranked = sorted(
            (-float(np.dot(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "spread_of_half", [1, 0.001], ids=["one cloud", "a cloud and a tight cluster"]
)
def test_estimates_are_unbiased_within_error_bounds_and_prune_most_vectors(
    spread_of_half,
):
    scales = np.tile([[1], [spread_of_half]], (2525, 64))
    data, query_vectors = np.split(np.random.default_rng(1).normal(1, scales), [5000])
    quantizer = Quantizer(fit_centres(data, 16), code_bits=256, seed=0)
    estimates, std_devs = InnerProductEstimator(quantizer, quantizer.encode(data))(
        query_vectors
    )
    exact = query_vectors @ data.T
    z_scores = (estimates - exact) / std_devs
    # A normally distributed error exceeds three standard deviations 0.27% of the time.
    assert abs(z_scores.mean()) < 0.02 and (abs(z_scores) > 3).mean() < 2 * 0.0027
    assert (estimates + 3 * std_devs >= np.sort(exact)[:, [-20]]).mean() < 0.1


def test_blockwise_search_finds_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate((rng.normal(size=(600, 24)) * rng.lognormal(size=(600, 1))).tolist())
    )
    index = build_index(make_vectors_df(spark, rows), min_code_bits=24)
    query_vectors = make_vectors_df(spark, rows[:150])
    exhaustive = search(index, query_vectors, 5, confidence=math.inf, block_rows=100)
    assert_rows_equal(exhaustive, brute_force_neighbours(rows, range(150), 5))
    assert recall(search(index, query_vectors, 5, block_rows=100), exhaustive) >= 0.99


def test_query_has_exact_scores_and_at_least_99_percent_recall(spark, medium_dir):
    rows = fetch_rows(medium_dir, "SELECT vec_id, embedding FROM embeddings")
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            rows, range(0, len(rows), 20), 20
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_neighbours(spark, medium_dir).collect()
    }
    common = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common) >= 0.99 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in common
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [9, None]),
        (14, [9, math.nan]),
        (15, [math.inf, 1]),
    ]
    valid_rows = [(1, [1, 0]), (3, [2, 5]), (2, [2, 5]), (2, [2, 5]), (4, [-1])]
    vectors = with_conflicting_columns(
        make_vectors_df(spark, [*valid_rows, *invalid_rows, (None, [9, 9])]),
        "score",
        "column",
        "bits",
    )
    result = search(
        build_index(vectors), vectors.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_rows_equal(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_returns_lowest_ids_when_all_vectors_are_identical(spark):
    vectors = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(500)]
    )
    result = search(
        build_index(vectors), vectors.where("vec_id = 1"), 3, block_rows=200
    )
    assert_rows_equal(result.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_matches_brute_force_with_heavily_duplicated_vector(spark):
    distinct_vectors = (
        np.random.default_rng(2).integers(-99, 99, (300, 16)).astype(float).tolist()
    )
    rows = [(299 - i, distinct_vectors[i * (i % 3 > 0)]) for i in range(300)]
    result = search(
        build_index(make_vectors_df(spark, rows)),
        make_vectors_df(spark, rows),
        4,
        confidence=math.inf,
        block_rows=160,
    )
    assert_rows_equal(result, brute_force_neighbours(rows, range(300), 4))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_empty_result_without_candidates(spark, rows):
    assert_rows_equal(
        search(
            build_index(make_vectors_df(spark, rows)), make_vectors_df(spark, rows), 5
        ),
        [],
    )
