"""Predefined queries that run the corpus operators on full Parquet tables in a directory.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``)
and ``embeddings`` (``vec_id``, ``embedding``). Texts and token ids are returned as hashes so that runs can be
compared. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillstream.llm import (
    byte_bpe,
    jaccard_join,
    language_id,
    neighbours,
    packing,
    quality,
    token_files,
    toxicity,
)
from tillstream.llm.labelled import in_fold
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.llm.tokenizing import load_tokenizer
from tillstream.llm.words import WHITE_SPACE
from tillstream.sources.folders import create_scratch_folder

DECISION_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _to_predictions(toxicity.score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _to_predictions(quality.score_quality(docs, model), held_out)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions_df = language_id.identify_language(
        docs, language_id.fit_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token training sequences using best-two-fit bin packing."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk with its sequence id, its offset and a checksum of its token ids."""
    tokenizer = load_tokenizer(
        docs.sparkSession, _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    )
    chunks = packing.chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, end_id=1)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and list the documents they contain."""
    tokenizer = load_tokenizer(
        spark, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    path = f"{create_scratch_folder(spark, 'tokens')}/blocks"
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, end_id=0
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning hashes of the token ids and decoded text."""
    vocabulary = byte_bpe.ByteBpe.load(
        spark, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return byte_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, decode_too=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document; return word counts and a hash of what remains."""
    normalized_text = regexp_replace(
        coalesce("text", lit("")), rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " "
    )
    text_sha256 = sha2(trim(normalized_text), 256).alias("kept_sha256")
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_sha256)


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 4-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join.similarity_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 4),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def _to_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
