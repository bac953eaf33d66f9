"""Language identification using a byte-level recurrent network, with predictions mean-pooled per document.

Texts are split into consecutive fixed-size windows, so many texts fit in one uniformly shaped batch
and the cost per byte is no higher for long texts than for short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstream.llm import gru
from tillstream.llm.frames import temp_column_name, with_struct_fields
from tillstream.llm.ragged import Ragged
from tillstream.llm.tasks import make_binary_udf, text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64

_MAX_LANGUAGES = 1000
_EXCERPTS_PER_TEXT = 8
# Sized so that a batch's hidden states fit in one CPU core's cache.
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``languages`` is sorted ascending; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return probabilities with shape (text, language), averaged over each text's bytes. Empty texts get zeros."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(text_indices), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            sums[batch] = (
                self.network.probabilities(windows[:, batch].astype(np.intp, order="C"))
                .sum(axis=1)
                .T
            )
        pooled = np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in sums.T]
        )
        return np.minimum(pooled / np.maximum(texts.lengths, 1)[:, None], 1)


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_excerpts: int = 16_000,
    hidden: int = 16,
    steps: int = 300,
) -> LanguageModel:
    """Train a language classifier on the documents that contain a letter and have a non-null ``label_col``.

    The network is trained on at most ``max_excerpts`` windows, sampled by hash from throughout the
    texts and roughly balanced across languages. Duplicate texts yield the same excerpts, which are deduplicated.
    """
    labelled = docs.select(
        "text", col(label_col).cast("string").alias("language")
    ).dropna(subset="language")
    doc_counts = dict(
        labelled.groupBy("language").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {_MAX_LANGUAGES} values")
    excerpts = (
        _sample_excerpts(
            labelled.where(_has_letter()), doc_counts, max_excerpts
        ).collect()
        if doc_counts
        else []
    )
    if not excerpts:
        return LanguageModel((), None)
    excerpt_languages, contents = zip(*excerpts)
    languages, labels = np.unique(excerpt_languages, return_inverse=True)
    windows, _ = _split_into_windows(
        Ragged.from_binary(pa.array(contents, pa.binary()))
    )
    return LanguageModel(
        tuple(languages.tolist()),
        gru.train(windows, labels, len(languages), hidden, steps),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability as ``score``.

    Rows are scored independently, and ties go to the first language in sort order. A text that is null or
    has no letters gets 'und' with a score of 0, as does every text if the model has no languages.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, undetermined)

    def predict_language(texts: Ragged) -> pa.Array:
        probabilities = model.probabilities(texts)
        top_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, probabilities.max(axis=1)], ["lang_pred", "score"]
        )

    prediction_col = temp_column_name()
    prediction = make_binary_udf(
        docs.sparkSession, predict_language, "lang_pred string, score double"
    )(text_bytes())
    result = when(_has_letter(), col(prediction_col)).otherwise(undetermined)
    return with_struct_fields(docs.withColumn(prediction_col, prediction), result).drop(
        prediction_col
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(
    labelled: DataFrame, doc_counts: dict[str, int], max_excerpts: int
) -> DataFrame:
    """Sample (``language``, ``excerpt``) rows at a rate inversely proportional to each language's document count."""
    content = col("content")
    max_offset = greatest(length(content) - WINDOW_BYTES, lit(0))
    starts = [
        (max_offset * ((i + 0.5) / _EXCERPTS_PER_TEXT)).cast("int") + 1
        for i in range(_EXCERPTS_PER_TEXT)
    ]
    excerpt = explode(
        array(*[substring(content, start, WINDOW_BYTES) for start in starts])
    ).alias("excerpt")
    excerpts = labelled.select("language", text_bytes().alias("content")).select(
        "language", excerpt
    )
    doc_count = create_map(
        *[lit(value) for entry in doc_counts.items() for value in entry]
    )[col("language")]
    # Expected rank in a random ordering of the language's excerpts. High ranks are filtered out before the shuffle.
    expected_rank = (
        pmod(xxhash64("excerpt"), lit(2**53)) / 2**53 * doc_count * _EXCERPTS_PER_TEXT
    )
    candidates = excerpts.where(expected_rank < max_excerpts).distinct()
    return candidates.orderBy(expected_rank, "language", "excerpt").limit(max_excerpts)


def _split_into_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows with shape (position, window), and each window's text index."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    pad_positions = np.repeat(
        texts.offsets[1:], window_counts * WINDOW_BYTES - texts.lengths
    )
    padded = np.insert(texts.values.astype(np.uint16), pad_positions, gru.PADDING)
    return padded.reshape(-1, WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )
