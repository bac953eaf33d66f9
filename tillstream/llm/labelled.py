"""Training data helpers for the classifiers: id-based fold assignment and bounded sampling of labelled texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32

from tillstream.llm.frames import text_key
from tillstream.llm.tasks import text_bytes
from tillstream.operators.joins import join_summary


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts by hash, returning ``content`` (UTF-8), ``text_key`` and ``label``.

    Labels other than 0 and 1 are ignored. Conflicting labels for the same id or text are resolved by
    majority vote, with ties going to 1.
    """
    votes = labels.select("doc_id", col(label_col).cast("int").alias("vote")).where(
        col("vote").isin(0, 1)
    )
    votes_by_id = votes.groupBy("doc_id").agg(avg("vote").alias("vote"))
    votes_by_text = join_summary(
        docs.select("doc_id", text_key()), votes_by_id, ["doc_id"]
    ).groupBy("text_key")
    sample = (
        votes_by_text.agg((avg("vote") >= 0.5).cast("int").alias("label"))
        .orderBy("text_key")
        .limit(max_texts)
    )
    texts = docs.select(text_bytes().alias("content"), text_key()).join(
        broadcast(sample), "text_key"
    )
    return texts.dropDuplicates(["text_key"]).select("content", "text_key", "label")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
