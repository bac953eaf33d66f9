"""Toxicity classification using logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature grows with the log of the number of
distinct words containing a hashed n-gram, and is damped by the count expected in a clean text of the same
length. An insult that never occurs in clean texts therefore has the same weight in long and short texts,
while a stem shared with harmless words does not inflate the scores of long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tillstream.llm.frames import temp_column_name, with_struct_fields
from tillstream.llm.labelled import sample_labelled_texts, prior_logit, sigmoid
from tillstream.llm.ragged import Ragged
from tillstream.llm.tasks import make_binary_udf, map_bytes, text_bytes
from tillstream.llm.words import Words, window_hashes
from tillstream.session import cached

# Character n-gram lengths. N-grams are taken from single words padded with a space on each side.
NGRAM_LENGTHS = (4, 5, 6, 8, 10)

_ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# G-test threshold; about one n-gram in 10,000 exceeds it by chance.
_MIN_EVIDENCE = 15
# An n-gram must be over four times as frequent in one class, which excludes mere language or topic markers.
_MIN_LOG_RATIO = 1.5
# A feature value is halved if the n-gram is expected in one in this many clean texts of the same length.
_CHANCE_DAMPING = 12
_TEXTS_PER_TASK = 2000


@dataclass(frozen=True)
class Ngrams:
    """Hashes of the selected n-grams, with their log-count ratios and per-word rates in clean texts."""

    hashes: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray

    def features(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the sparse feature indices and scaled values for each text."""
        word_ids, vocab_chars = _extract_distinct_words(texts)
        indices, word_counts = (
            self._places(vocab_chars)
            .take(word_ids.values)
            .regroup(word_ids.offsets)
            .tally()
        )
        expected_counts = self.clean_rates[indices.values] * indices.spread(
            word_ids.lengths
        )
        return indices, self.ratios[indices.values] * (1 + np.log(word_counts)) / (
            1 + _CHANCE_DAMPING * expected_counts
        )

    def _places(self, vocab_chars: Ragged) -> Ragged:
        """Return the feature indices of the selected n-grams in each word."""
        word_ids, indices = [], []
        for length in NGRAM_LENGTHS:
            hashes = window_hashes(vocab_chars, length)
            positions = (
                pc.index_in(hashes.values.view(np.int64), pa.array(self.hashes))
                .fill_null(-1)
                .to_numpy()
            )
            matched = hashes.holding(positions).where(positions >= 0)
            word_ids.append(matched.row_numbers())
            indices.append(matched.values)
        word_ids = np.concatenate(word_ids)
        indices = np.concatenate(indices)
        return Ragged.of_lengths(
            indices[np.argsort(word_ids)],
            np.bincount(word_ids, minlength=len(vocab_chars)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model with one coefficient per n-gram. ``examples`` is the number of labelled training texts."""

    ngrams: Ngrams
    coefficients: np.ndarray
    intercept: float
    examples: int

    def probabilities(self, texts: Ragged) -> np.ndarray:
        indices, values = self.ngrams.features(texts)
        terms = indices.holding(values * self.coefficients[indices.values])
        return sigmoid(self.intercept + terms.reduce(np.add, np.float64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_texts: int = 16_000,
    max_features: int = 8192,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on the documents listed in ``labels``, which has ``doc_id`` and a 0/1 column named by ``label``.

    At most ``max_texts`` distinct texts are used. Spark counts their n-grams, and the ``max_features`` most
    discriminative are used in a logistic regression with an L2 ``penalty``. With only one class or no
    labels, the model predicts the smoothed base rate for every text.
    """
    num_partitions = max(1, max_texts // _TEXTS_PER_TASK)
    with cached(
        sample_labelled_texts(docs, labels, label, max_texts).coalesce(num_partitions)
    ) as sample:
        partial_counts = map_bytes(
            sample.select("content", "label"),
            _count_ngrams,
            "ngram long, clean double, toxic double",
        )
        with cached(
            partial_counts.groupBy("ngram")
            .sum("clean", "toxic")
            .toDF(*partial_counts.columns)
        ) as counts:
            ngrams = _select_informative_ngrams(counts, max_features)

        def extract_features(texts: Ragged) -> pa.Array:
            indices, values = ngrams.features(texts)
            arrays = (
                indices.to_lists(),
                indices.holding(values.astype(np.float32)).to_lists(),
            )
            return pa.StructArray.from_arrays(arrays, ["places", "values"])

        features_col = make_binary_udf(
            docs.sparkSession,
            extract_features,
            "places array<int>, values array<float>",
        )("content")
        train_table = (
            with_struct_fields(sample, features_col)
            .drop("content")
            .toArrow()
            .sort_by("text_key")
        )
    targets = train_table["label"].to_numpy()
    if not len(ngrams.hashes):
        return ToxicityModel(ngrams, np.zeros(0), prior_logit(targets), len(targets))
    indices = Ragged.from_lists(train_table["places"])
    values = Ragged.from_lists(train_table["values"]).values
    return ToxicityModel(
        ngrams,
        *_fit_logistic_regression(
            indices, values, len(ngrams.hashes), targets, penalty
        ),
        len(targets),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the toxicity probability of each full text. Rows are scored independently; null text is treated as empty."""

    def toxicity(texts: Ragged) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return docs.withColumn(
        output, make_binary_udf(docs.sparkSession, toxicity, "double")(text_bytes())
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A model trained on no labels drops nothing."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
        if model.examples
        else docs
    )


def _extract_distinct_words(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return each text's distinct word ids and the code points of each space-padded vocabulary word.

    Words are lowercased, and ASCII punctuation is treated as whitespace.
    """
    cleaned_texts = (
        texts[row].tobytes().translate(_ASCII_PUNCTUATION_TO_SPACES)
        for row in range(len(texts))
    )
    words = Words.of(
        Ragged.from_binary(
            pa.array([text.decode(errors="replace").lower() for text in cleaned_texts])
        )
    )
    dict_encoded = words.spelled().dictionary_encode()
    vocabulary = [
        f" {word} "
        for word in dict_encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
    ]
    code_points = np.frombuffer(
        "".join(vocabulary).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_ids = words.starts.holding(dict_encoded.indices.to_numpy()).distinct()
    return word_ids, Ragged.of_lengths(code_points, list(map(len, vocabulary)))


def _count_ngrams(texts: Ragged, labels: pa.Array) -> dict:
    """Count n-grams in a batch's clean and toxic texts. An extra row with a null key holds the word totals.

    Words are deduplicated per text, so a stem shared by many insults gets a high count but a repeated word does not.
    """
    word_ids, vocab_chars = _extract_distinct_words(texts)
    doc_freqs = np.bincount(
        2 * word_ids.values + word_ids.spread(labels.to_numpy()),
        minlength=2 * len(vocab_chars),
    ).reshape(-1, 2)
    windows = [window_hashes(vocab_chars, length) for length in NGRAM_LENGTHS]
    window_word_ids = np.concatenate([hashes.row_numbers() for hashes in windows])
    ngrams, ngram_ids = np.unique(
        np.concatenate([hashes.values for hashes in windows]), return_inverse=True
    )
    clean, toxic = (
        np.append(np.bincount(ngram_ids, freqs[window_word_ids]), float(freqs.sum()))
        for freqs in doc_freqs.T
    )
    keys = pa.concat_arrays([pa.array(ngrams.view(np.int64)), pa.nulls(1, pa.int64())])
    return {"ngram": keys, "clean": clean, "toxic": toxic}


def _select_informative_ngrams(counts: DataFrame, max_features: int) -> Ngrams:
    """Select the n-grams that best separate the classes, ranked by G statistic."""
    _, clean_words, toxic_words = counts.where(col("ngram").isNull()).first() or (
        None,
        0,
        0,
    )
    if not clean_words or not toxic_words:
        return Ngrams(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    clean, toxic = col("clean"), col("toxic")
    pooled_rate = (clean + toxic) / (clean_words + toxic_words)
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (total_words * pooled_rate))
        ).otherwise(0)
        for observed, total_words in ((clean, clean_words), (toxic, toxic_words))
    )
    log_ratio = log((toxic + 1) / toxic_words) - log((clean + 1) / clean_words)
    significant = counts.dropna().where(
        (g_statistic >= _MIN_EVIDENCE) & (F.abs(log_ratio) >= _MIN_LOG_RATIO)
    )
    top_ngrams = significant.orderBy(g_statistic.desc(), "ngram").limit(max_features)
    selected = top_ngrams.select(
        "ngram", log_ratio.alias("ratio"), (clean / clean_words).alias("clean_rate")
    )
    return Ngrams(
        *(column.to_numpy() for column in selected.toArrow().sort_by("ngram").columns)
    )


def _fit_logistic_regression(
    indices: Ragged,
    values: np.ndarray,
    num_features: int,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on sparse ``indices`` and ``values``, returning the coefficients and intercept."""
    rows = indices.row_numbers()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[:-1]
        logits = params[-1] + np.bincount(
            rows, values * coefficients[indices.values], len(labels)
        )
        errors = sigmoid(logits) - labels
        coef_gradient = (
            np.bincount(indices.values, values * errors[rows], num_features)
            + penalty * coefficients
        )
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty * (
            coefficients**2
        ).sum() / 2
        return loss, np.append(coef_gradient, errors.sum())

    solution = _minimize_lbfgs(
        loss_and_gradient, np.append(np.zeros(num_features), prior_logit(labels))
    )
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(
    loss_and_gradient: Callable,
    params: np.ndarray,
    max_iter: int = 150,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize a smooth, strictly convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history = []
    scale = 1 / max(1, np.linalg.norm(gradient))
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = scale * direction
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction <= 1e-8 * max(loss, 1):
            break
        while (trial := loss_and_gradient(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        grad_diff = trial[1] - gradient
        history = [*history, (direction, grad_diff)][-history_size:]
        scale = direction @ grad_diff / (grad_diff @ grad_diff)
        params, (loss, gradient) = params + direction, trial
    return params
