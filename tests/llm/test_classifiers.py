"""Tests for the toxicity, quality and language classifiers: held-out accuracy and edge cases."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_ragged_bytes,
    make_docs_df,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.making import make_df
from tillstream.llm import gru, language_id, quality, queries, toxicity
from tillstream.llm.additive_model import fit_additive_model
from tillstream.llm.labelled import sample_labelled_texts

CLASSIFIERS = {
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity),
    "quality": (quality.fit_quality, quality.score_quality),
}
# Each entry is (query, training table, label column, held-out remainder, held-out modulus).
QUERIES = [
    (queries.toxicity_scores, "labels", "toxic", 2, 4),
    (queries.quality_scores, "labels", "quality", 0, 5),
    (queries.predicted_languages, "documents", "lang", 1, 3),
]


def is_held_out(doc_ids, remainder, modulus):
    return doc_ids.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % modulus == remainder
    )


def make_training_rows(spark, label):
    """Build documents and labels where every third text has a synthetic uppercase insult and label 1."""
    docs = [
        (i, random_text(i, 40) + " YOU GRUMBLEWART!!!" * (i % 3 == 0))
        for i in range(120)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(120)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (3, 1),
    ]
    return make_docs_df(spark, docs), make_df(
        spark, labels, f"doc_id long, {label} int"
    )


@pytest.mark.parametrize(("query", "table", "label", "remainder", "modulus"), QUERIES)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path, query, table, label, remainder, modulus
):
    result = query(spark, medium_dir)
    predictions = result.toPandas()
    ground_truth = pd.read_parquet(f"{medium_dir}/{table}.parquet")
    assert predictions["held_out"].equals(
        is_held_out(predictions["doc_id"], remainder, modulus)
    )
    assert predictions["score"].between(0, 1).all()
    held_out = predictions[predictions["held_out"]].merge(ground_truth)
    assert (
        held_out["lang_pred" if label == "lang" else "predicted"] == held_out[label]
    ).mean() >= 0.96

    ground_truth.loc[is_held_out(ground_truth["doc_id"], remainder, modulus), label] = (
        ground_truth[label][0]
    )
    ground_truth.to_parquet(tmp_path / f"{table}.parquet")
    if table == "labels":
        (tmp_path / "documents.parquet").symlink_to(
            Path(medium_dir, "documents.parquet")
        )
    assert_rows_equal(query(spark, str(tmp_path)), result.collect())


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_all_edge_case_rows_using_only_text(spark, label):
    fit, score = CLASSIFIERS[label]
    model = fit(
        *(with_conflicting_columns(df) for df in make_training_rows(spark, label))
    )
    scored = score(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS), "score"), model
    )
    rows = scored.select("text", "score").collect()
    score_by_text = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(score_by_text)
    assert score_by_text[None] == score_by_text[""] and all(
        0 <= value <= 1 for value in score_by_text.values()
    )
    assert preserves_conflicting_columns(scored)
    assert_rows_equal(score(make_docs_df(spark, []), model), [])


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, label):
    (fit, score), (docs, labels) = CLASSIFIERS[label], make_training_rows(spark, label)
    for model, rate in [
        (fit(docs.limit(0), labels), 0.5),
        (fit(docs, labels.where(col(label) == 0)), 0.5 / 81),
    ]:
        assert_rows_equal(score(docs, model).select("score").distinct(), [(rate,)])


def test_detects_insult_at_end_of_long_text_case_insensitively(spark):
    model = toxicity.fit_toxicity(*make_training_rows(spark, "toxic"))
    docs = make_docs_df(
        spark, [(1, LONG_TEXT), (2, f"{LONG_TEXT} you Grumblewart."), (3, None)]
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, model, 0.3).select("doc_id"), [(1,), (3,)]
    )


def test_ambiguous_stem_is_scored_relative_to_text_length(spark):
    def make_text(seed, num_words, num_stem_words):
        return random_text(seed, num_words) + "".join(
            f" grumb{seed}x{suffix}" for suffix in range(num_stem_words)
        )

    # Synthetic data: the stem occurs by chance in 1 in 500 words of clean text, versus 1 in 10 of toxic text.
    rows = [
        (
            seed,
            make_text(seed, 30, 3) if seed % 4 == 0 else make_text(seed, 250, seed % 2),
        )
        for seed in range(200)
    ]
    labels = make_df(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(200)],
        "doc_id long, toxic int",
    )
    model = toxicity.fit_toxicity(make_docs_df(spark, rows), labels)
    docs = make_docs_df(
        spark,
        enumerate(
            [make_text(901, 250, 1), make_text(902, 3000, 5), make_text(903, 30, 3)]
        ),
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, model, 0.3).select("doc_id"), [(0,), (1,)]
    )


def test_sample_is_bounded_and_deduplicated_with_majority_label(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (4, "b"),
            (4, "b"),
            (5, None),
            (6, "unlabelled"),
        ],
    )
    labels = make_df(
        spark,
        [(1, 0), (2, 0), (3, 1), (4, 0), (4, 1), (5, 0), (6, 7)],
        "doc_id long, toxic int",
    )
    assert_rows_equal(
        sample_labelled_texts(docs, labels, "toxic", 9).drop("text_key"),
        [(b"a", 0), (b"b", 1), (b"", 0)],
    )
    assert sample_labelled_texts(docs, labels, "toxic", 2).count() == 2


def test_quality_features_match_hand_computed_values():
    actual, blank = (
        dict(zip(quality.FEATURES, row))
        for row in quality.measure(to_ragged_bytes(["Go on.\ngo on.\n\n#1", ""]))
    )
    expected = {
        "capitals": 1 / 17,
        "symbols": 1 / 17,
        "words": 5,
        "distinct_words": 3 / 5,
        "commonest_word": 2 / 5,
    }
    expected |= {
        "repeated_word_pairs": 1 / 4,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not any(blank.values())


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in (baseline, pairwise)
    ]
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.Network.random(3, 4, rng))
    )
    windows = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 2, 1])
    windows[3:, 0] = gru.PADDING

    def loss(weights):
        return -np.log(
            weights.probabilities(windows)[labels, :, np.arange(4)].T[
                windows != gru.PADDING
            ]
        ).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * delta}))
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    windows = np.array([[1, 2], [3, 4], [gru.PADDING, 5], [gru.PADDING, 6]])
    network = gru.train(windows, np.array([0, 1]), classes=2, hidden=4, steps=5)
    assert network.probabilities(windows)[:, :2, 0] == pytest.approx(
        network.probabilities(windows[:2])[:, :, 0]
    )


def test_language_id_handles_edge_cases_and_mixed_language_text(spark):
    texts = {"aa": "alma mala lama ", "zz": "zirk krix xyz "}
    examples = [
        (text * (i + 1), lang) for lang, text in texts.items() for i in range(9)
    ]
    train_df = make_df(
        spark,
        [*examples, (None, "nn"), ("123", "nn"), ("alma", None)],
        "text string, lang string",
    )
    model = language_id.fit_language_model(
        with_conflicting_columns(train_df, "language"), steps=60
    )
    assert model.languages == ("aa", "zz")

    mixed = texts["aa"] * 1000 + texts["zz"] * 3000
    docs = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_ROWS, (20, "12 + 3!"), (21, mixed)]),
        "score",
        "lang_pred",
    )
    result = language_id.identify_language(docs, model)
    predictions = {row.text: (row.lang_pred, row.score) for row in result.collect()}
    assert predictions[None] == predictions[""] == predictions["12 + 3!"] == ("und", 0)
    assert predictions[mixed] == ("zz", pytest.approx(0.75, abs=0.05))
    assert predictions[LONG_TEXT][0] in model.languages
    assert result.count() == len(EDGE_CASE_ROWS) + 2 and preserves_conflicting_columns(
        result
    )
    assert_rows_equal(language_id.identify_language(make_docs_df(spark, []), model), [])


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.fit_language_model(
        make_df(spark, [], "text string, lang string")
    )
    assert_rows_equal(
        language_id.identify_language(make_docs_df(spark, [(1, "hello")]), model),
        [(1, "hello", "und", 0.0)],
    )
