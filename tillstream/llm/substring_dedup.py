"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

Shuffling every suffix would move the corpus once per word in a window. Most suffixes are shallow leaves
that a cheap prefilter can rule out: equal windows have the same anchor (minimizer), the n-gram of about half
a window with the smallest hash. Only windows whose anchor also occurs in another text enter the trees,
which compare the actual words. Among exact duplicates of a text, only the first is inserted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tillstream.llm.frames import temp_column_name, text_key, total, with_struct_fields
from tillstream.llm.ragged import Ragged, run_lengths, is_run_start
from tillstream.llm.shared_keys import find_shared_keys
from tillstream.llm.suffix_trees import find_duplicate_positions
from tillstream.llm.tasks import make_binary_udf, map_bytes, text_bytes
from tillstream.llm.words import Words, mix64, window_hashes, window_starts
from tillstream.operators.joins import join_summary
from tillstream.sources.folders import materialize_and_clean_shuffles

SUFFIXES_PER_GROUP = 100_000

_ESTIMATED_BYTES_PER_WORD = 6
_PASSAGE_SCHEMA = (
    "passage binary, doc_id long, text_key long, start long, suffixes long"
)
_DEDUP_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalization, and always against the original input. Duplicate words are
    removed from ``text`` along with their trailing whitespace. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, the ``start`` and ``length`` in words of each maximal duplicate passage.

    All rows are returned. Null text stays null and has no words; text shorter than a window is unchanged.
    Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_dedup_result(docs, window, suffixes_per_group, result_col),
        col(result_col),
    ).drop(result_col)


def without_repeats(
    docs: DataFrame, window: int = 13, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Deduplicate like ``remove_duplicate_substrings``, but add no columns and drop rows that lose all their words."""
    result_col = temp_column_name()
    result = col(result_col)
    is_fully_removed = (result["n_removed"] > 0) & (
        result["n_removed"] == result["n_words"]
    )
    filtered_df = _with_dedup_result(
        docs, window, suffixes_per_group, result_col
    ).where(~is_fully_removed)
    return filtered_df.withColumn("text", result["text"]).drop(result_col)


def _find_duplicate_substrings(
    docs: DataFrame, window: int, suffixes_per_group: int
) -> DataFrame:
    """Return ``digest`` and ``found`` (smallest id, duplicate offsets) for texts with copies or duplicate passages."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = docs.select(
        _text_digest().alias("digest"),
        text_key(),
        _doc_id_sort_key(),
        length(text_bytes()).alias("bytes"),
    )
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_id"),
        F.sum("bytes").alias("bytes"),
    )
    originals = materialize_and_clean_shuffles(
        rows.groupBy("digest", "text_key").agg(*agg_exprs), "originals"
    )

    passages = materialize_and_clean_shuffles(
        _candidate_passages(docs, originals, window), "passages"
    )
    positions_by_doc = find_duplicate_positions(
        passages, window, suffixes_per_group
    ).groupBy("doc_id", "text_key")
    duplicates = originals.join(
        positions_by_doc.agg(collect_set("position").alias("positions")),
        ["doc_id", "text_key"],
        "left",
    )
    duplicates = duplicates.where(
        col("positions").isNotNull() | (col("last_id") > col("doc_id"))
    )
    return materialize_and_clean_shuffles(
        duplicates.select("digest", struct("doc_id", "positions").alias("found")),
        "repeats",
    )


def _text_digest() -> Column:
    return unhex(sha2(text_bytes(), 256))


def _doc_id_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_id")


def _anchor_hashes(words: Words, window: int) -> Ragged:
    """Return the hash of each window's anchor."""
    ngrams_per_window = (window + 1) // 2
    ngram_hashes = window_hashes(words.hashes(), window - ngrams_per_window + 1)
    min_hashes = ngram_hashes.values.copy()
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_hashes[:-offset], ngram_hashes.values[offset:], out=min_hashes[:-offset]
        )
    starts = window_starts(ngram_hashes, ngrams_per_window)
    return starts.holding(mix64(min_hashes[starts.values]))


def _candidate_passages(
    docs: DataFrame, originals: DataFrame, window: int
) -> DataFrame:
    """Extract runs of consecutive windows with shared anchors from the first copy of each text."""

    def get_distinct_anchors(texts: Ragged) -> Ragged:
        return _anchor_hashes(Words.of(texts), window).distinct()

    def extract_passages(
        texts: Ragged, doc_ids: pa.Array, text_keys: pa.Array, shared_anchors: pa.Array
    ) -> dict:
        words = Words.of(texts)
        anchors = _anchor_hashes(words, window)
        is_candidate = pc.is_in(
            anchors.values.view(np.int64), shared_anchors.flatten()
        ).to_numpy(zero_copy_only=False)
        starts, counts = _find_runs(anchors.holding(is_candidate))
        rows = starts.row_numbers()
        return {
            "passage": words.excerpts(
                words.starts.offsets[rows] + starts.values, counts + window - 1
            ).to_binary(),
            "doc_id": doc_ids.take(rows),
            "text_key": text_keys.take(rows),
            "start": starts.values,
            "suffixes": counts,
        }

    expected_anchors = (
        4 * total(originals, "bytes") // (_ESTIMATED_BYTES_PER_WORD * (window + 3))
    )
    candidates = find_shared_keys(docs, get_distinct_anchors, expected_anchors).join(
        originals, "text_key"
    )
    texts = docs.select(text_bytes().alias("content"), _doc_id_sort_key(), text_key())
    texts = join_summary(
        texts, candidates.select("doc_id", "text_key", "shared"), ["doc_id", "text_key"]
    )
    return map_bytes(
        texts.select("content", "doc_id", "text_key", "shared"),
        extract_passages,
        _PASSAGE_SCHEMA,
    )


def _find_runs(mask: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the row-relative start and the length of each maximal run of true values."""
    true_positions = mask.holding(mask.positions()).where(mask.values)
    is_first = is_run_start(
        true_positions.values - np.arange(len(true_positions.values))
    ) | (true_positions.positions() == 0)
    return true_positions.where(is_first), run_lengths(is_first)


def _with_dedup_result(
    docs: DataFrame, window: int, suffixes_per_group: int, result_col: str
) -> DataFrame:
    """Add a struct column with the deduplicated text, word counts and removed spans."""

    def deduplicate_texts(
        texts: Ragged, positions: pa.Array, is_later_copy: pa.Array
    ) -> pa.Array:
        words = Words.of(texts)
        duplicate_positions = Ragged.from_lists(positions)
        is_removed = words.starts.spread(
            is_later_copy.to_numpy(zero_copy_only=False) & (words.counts >= window)
        )
        start_indexes = (
            duplicate_positions.spread(words.starts.starts) + duplicate_positions.values
        )
        for offset in range(window):
            is_removed[start_indexes + offset] = True
        starts, lengths = _find_runs(words.starts.holding(is_removed))
        spans = pa.StructArray.from_arrays(
            [starts.values, lengths], ["start", "length"]
        )
        fields = {
            "text": _remove_spans(words, starts, lengths).to_binary(),
            "n_words": words.counts,
            "n_removed": starts.holding(lengths).reduce(np.add),
            "removed_spans": starts.holding(spans).to_lists(),
        }
        return pa.record_batch(fields).to_struct_array()

    digest_col = temp_column_name()
    match_col = temp_column_name()
    duplicates = _find_duplicate_substrings(docs, window, suffixes_per_group).toDF(
        digest_col, match_col
    )
    joined_df = docs.withColumn(digest_col, _text_digest()).join(
        duplicates, digest_col, "left"
    )
    is_later_copy = coalesce(_doc_id_sort_key() > col(match_col)["doc_id"], lit(False))
    result = make_binary_udf(
        docs.sparkSession, deduplicate_texts, _DEDUP_RESULT_SCHEMA
    )(text_bytes(), col(match_col)["positions"], is_later_copy)
    text = when(col("text").isNotNull(), col(result_col)["text"].cast("string"))
    deduped_df = joined_df.withColumn(result_col, result).withColumn(
        result_col, col(result_col).withField("text", text)
    )
    return deduped_df.drop(digest_col, match_col)


def _remove_spans(words: Words, starts: Ragged, lengths: np.ndarray) -> Ragged:
    """Remove word spans from the texts. Each span extends to the next word or the end of its text."""
    texts = words.texts
    word_starts = np.append(words.starts.values, len(words.texts.values))
    start_indexes = starts.spread(words.starts.starts) + starts.values
    byte_starts = word_starts[start_indexes]
    byte_ends = np.minimum(
        word_starts[start_indexes + lengths], starts.spread(texts.offsets[1:])
    )
    bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    return Ragged.of_lengths(
        texts.values[keep_mask],
        texts.lengths - starts.holding(byte_ends - byte_starts).reduce(np.add),
    )
