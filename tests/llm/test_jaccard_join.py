"""Tests for the pigeonhole set-similarity join, checked against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm import jaccard_join, queries
from tillstream.llm.jaccard_join import drop_near_duplicates, similarity_groups
from tillstream.operators.joins import join_summary


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width]) for pos in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_groups(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups, link_counts = list(range(len(rows))), [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            old_group, new_group = groups[j], groups[i]
            groups = [new_group if group == old_group else group for group in groups]
    for (doc_id, _), shingle_set, group, link_count in zip(
        rows, shingle_sets, groups, link_counts
    ):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None), link_count


def assert_matches_brute_force(docs, rows, width, threshold, count_links, **options):
    expected = [
        row if count_links else row[:3]
        for row in brute_force_groups(rows, width, threshold)
    ]
    assert_rows_equal(
        similarity_groups(docs, width, threshold, count_links, **options), expected
    )


def make_near_duplicates(seed, families, generations):
    """Generate texts of varying length, each with successive edits whose similarities straddle typical thresholds."""
    rng, texts = Random(seed), []
    for text_seed in range(families):
        words = random_text(text_seed, rng.randint(1, 120)).split()
        for _ in range(generations):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 1 + len(words) // 9)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = [
                    f"e{rng.random()}"
                ] * rng.randint(0, 1)
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, 0.9), (2, 0.85), (3, 0.8), (4, 0.5), (1, 1.0)]
)
def test_groups_and_links_are_exact_across_bands_and_small_blocks(
    spark, as_if_large, width, threshold
):
    rows = make_near_duplicates(width, families=80, generations=5)
    assert_matches_brute_force(
        make_docs_df(spark, rows).repartition(4),
        rows,
        width,
        threshold,
        True,
        block_shingles=600,
    )


def test_threshold_is_exact_and_inclusive_at_every_set_size(spark):
    texts = []
    for size in range(1, 140):
        for extra in (size * 15 // 85, size * 15 // 85 + 1):
            words = [f"{len(texts)}-{i}" for i in range(size + extra)]
            texts += [" ".join(words[:size]), " ".join(words)]
    groups = similarity_groups(make_docs_df(spark, enumerate(texts)), 1, 0.85).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        groups, [(doc_id, doc_id - (doc_id % 4 == 1)) for doc_id in range(len(texts))]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_large_group_with_outliers_across_many_blocks(spark, count_links):
    rng = Random(0)
    base_words = random_text(0, 80).split()
    edits = [rng.sample(range(80), rng.randint(0, 7)) for _ in range(400)]
    texts = [
        " ".join(
            f"e{pos}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )
        for positions in edits
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        make_docs_df(spark, rows), rows, 2, 0.85, count_links, block_shingles=2000
    )


def test_posting_list_with_many_groups_avoids_join_fan_out(spark, monkeypatch):
    def join_summary_spy(*args):
        joined = join_summary(*args)
        row_counts.append(joined.count())
        return joined

    row_counts, set_ids = [], range(100)
    monkeypatch.setattr(jaccard_join, "join_summary", join_summary_spy)
    probes = spark.createDataFrame(
        [(n, n // 2, 0, [7], [0], [7]) for n in set_ids], jaccard_join._PROBE_SCHEMA
    )
    block_assignments = jaccard_join._SetSimilarityJoin(
        jaccard_join.PigeonholeScheme(0.8), block_shingles=2
    )._other_visits(probes)
    assert_rows_equal(
        block_assignments,
        [(n, block) for n in set_ids for block in range(1, 50) if block != n // 2],
    )
    assert max(row_counts) <= len(set_ids)


def test_handles_edge_cases_and_long_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (40, f"{LONG_TEXT} more"),
        (41, " SAME\nWords again"),
        (42, "É"),
        (43, "é"),
        (44, "no id"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "n_shingles", "component_id"
    )
    assert_matches_brute_force(docs, rows, 4, 0.85, count_links=True)
    assert_rows_equal(similarity_groups(make_docs_df(spark, [])), [])


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    deduped = drop_near_duplicates(with_conflicting_columns(make_docs_df(spark, rows)))
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        [(2, f"{text} more"), (5, None), (6, None), (None, "alone")],
    )
    assert preserves_conflicting_columns(deduped)


@pytest.mark.parametrize("arguments", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        similarity_groups(make_docs_df(spark, []), *arguments)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        queries.SHINGLE_COMPONENTS_SQL,
        medium_dir,
    )
