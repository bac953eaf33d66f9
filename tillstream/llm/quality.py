"""Score document quality from full-text statistics using an interpretable additive model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.llm.additive_model import AdditiveModel, fit_additive_model
from tillstream.llm.frames import temp_column_name
from tillstream.llm.labelled import sample_labelled_texts
from tillstream.llm.ragged import Ragged
from tillstream.llm.tasks import make_binary_udf, text_bytes
from tillstream.llm.words import Words, ascii_lower, hash_spans, window_hashes

_PUNCTUATION = ".!?,;:'\"()-"
# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!?",
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "white_space": string.whitespace.encode(),
}

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_five_words",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_texts: int = 30_000,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit a quality model on the documents listed in ``labels`` (``doc_id`` and a 0/1 column named by ``label``).

    Executors extract features from at most ``max_texts`` distinct texts, and the model is fitted on those features.
    Its terms refer to ``FEATURES`` by index. With a single class or no labels, the model predicts the smoothed
    base rate for every text.
    """

    def extract_features(texts: Ragged) -> pa.Array:
        return Ragged.of_lengths(
            measure(texts).ravel(), np.full(len(texts), len(FEATURES))
        ).to_lists()

    features = make_binary_udf(docs.sparkSession, extract_features, "array<double>")(
        "content"
    ).alias("features")
    sample_df = sample_labelled_texts(docs, labels, label, max_texts).select(
        "text_key", "label", features
    )
    table = sample_df.toArrow().sort_by("text_key")
    feature_matrix = Ragged.from_lists(table["features"]).values.reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), pairs)


def score_quality(
    docs: DataFrame, model: AdditiveModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each text is high quality. Rows are scored independently; null text counts as empty."""

    def predict_quality(texts: Ragged) -> pa.Array:
        return pa.array(model.probabilities(measure(texts)))

    return docs.withColumn(
        output,
        make_binary_udf(docs.sparkSession, predict_quality, "double")(text_bytes()),
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. A model fitted without labels keeps all rows."""
    score = temp_column_name()
    return (
        score_quality(docs, model, score).where(col(score) >= threshold).drop(score)
        if model.examples
        else docs
    )


def measure(texts: Ragged) -> np.ndarray:
    """Compute one row of language-agnostic ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    words = Words.of(ascii_lower(texts))
    columns = _byte_features(texts) | _word_features(words) | _line_features(words)
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)


def _byte_features(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(texts[row], minlength=256) for row in range(len(texts))]
    )
    return {
        name: _safe_divide(counts[:, list(chars)].sum(axis=1), texts.lengths)
        for name, chars in _BYTE_CLASSES.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    word_lengths = words.starts.holding(words.ends - words.starts.values)
    hashes = words.hashes()
    vocabulary, frequencies = hashes.tally()
    return {
        "words": words.counts,
        "mean_word_bytes": _mean(word_lengths),
        "longest_word_bytes": word_lengths.reduce(np.maximum),
        "short_words": _mean(word_lengths.holding(word_lengths.values <= 3)),
        "distinct_words": _safe_divide(vocabulary.lengths, words.counts),
        "commonest_word": _safe_divide(
            vocabulary.holding(frequencies).reduce(np.maximum), words.counts
        ),
        "repeated_word_pairs": _duplicate_ratio(window_hashes(hashes, 2)),
        "repeated_five_words": _duplicate_ratio(window_hashes(hashes, 5)),
    }


def _line_features(words: Words) -> dict[str, np.ndarray]:
    """Compute line-level features, ignoring blank lines."""
    data = words.texts.values
    line_first_words = np.searchsorted(
        words.starts.values, np.flatnonzero(data == ord("\n"))
    )
    bounds = np.union1d(line_first_words, words.starts.offsets)
    starts = words.starts.values[bounds[:-1]]
    ends = words.ends[bounds[1:] - 1]
    lines = Ragged(
        hash_spans(data, starts, ends), np.searchsorted(bounds, words.starts.offsets)
    )
    return {
        "words_per_line": _safe_divide(words.counts, lines.lengths),
        "finished_lines": _mean(lines.holding(np.isin(data[ends - 1], list(b'.!?"')))),
        "repeated_lines": _duplicate_ratio(lines),
    }


def _safe_divide(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return totals / np.maximum(counts, 1)


def _mean(rows: Ragged) -> np.ndarray:
    return _safe_divide(rows.reduce(np.add), rows.lengths)


def _duplicate_ratio(rows: Ragged) -> np.ndarray:
    return _safe_divide(rows.lengths - rows.distinct().lengths, rows.lengths)
