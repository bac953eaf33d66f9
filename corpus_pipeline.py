"""Build packed training sequences from raw documents with two filters, two deduplication stages, and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory whose ``documents``
and ``labels`` tables are used to train the filters. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--keep-stages FOLDER]
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstream.llm import jaccard_join, quality, substring_dedup, toxicity
from tillstream.llm.queries import packing_layout, read_table
from tillstream.session import create_session
from tillstream.sources.folders import Folder, replace_materialized

MIN_QUALITY = MAX_TOXICITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring below ``MIN_QUALITY``. Null text is scored as empty. With no labels, all rows are kept."""
    model = quality.fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model, MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring at least ``MAX_TOXICITY``. Null text is scored as empty. With no labels, all rows are kept."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, MAX_TOXICITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are deduplicated. Null and blank texts never match other texts and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a lower ID, and recompute ``n_chars``.

    Rows that lose all their words are dropped. Null, empty and shorter texts are unchanged.
    """
    deduped = substring_dedup.without_repeats(docs, window=13)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence. Null or empty text yields one EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``path`` under the stage name so it can be audited.

    Reruns resume after the last completed stage, so the input tables must not change between runs. Each output is
    staged and only renamed once fully written. A checkpoint directory created for a different ``sf_dir`` is rejected.
    """
    folder = Folder(spark, path)
    if (original_dir := folder.first_value("_tables.json", lambda: sf_dir)) != sf_dir:
        raise ValueError(
            f"{path} was started on {original_dir}; use a new folder for {sf_dir}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.contains(name):
            temp_name = f"_draft-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{temp_name}")
            folder.rename(temp_name, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packing layout")
    parser.add_argument(
        "--keep-stages",
        metavar="FOLDER",
        help="keep each stage's result here, and resume from there",
    )
    args = parser.parse_args()
    spark = create_session()
    checkpoint_dir = args.keep_stages
    packed = (
        run_with_checkpoints(spark, args.tables, checkpoint_dir)
        if checkpoint_dir
        else run(spark, args.tables)
    )
    packed.write.parquet(args.output)


if __name__ == "__main__":
    main()
