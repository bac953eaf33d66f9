"""Small test corpora and brute-force helpers. All text, including any offensive words, is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.making import make_df
from tillstream.llm.ragged import Ragged

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "content text_key row_key digest found group label key row shard set_id passage rank bytes a.b".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    randrange = Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = random_text(0, 400_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "It's  42.\n\nTwo\tlines ,  É é 😀 漢字   no  break  \x1c \x85 \x00 | | <|endoftext|> ",
    "x" * 5000,
    "same words again",
    "same words again",
    LONG_TEXT,
]
# Includes a duplicate row, a duplicate ID, a null ID and extreme ID values.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "word"),
    (3, "other"),
    (None, "no id"),
    (-(2**62), "low"),
    (2**62, "high"),
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    values = (
        result.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    return values == [("mine",) * len(CONFLICTING_COLUMNS)]


def to_ragged_bytes(texts: Iterable[str | None]) -> Ragged:
    return Ragged.from_binary(pa.array([text or "" for text in texts], pa.string()))


def split_reference_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    name: str, texts: Iterable[str | None], end: Iterable[int] = ()
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the ``end`` token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end]
        for text in texts
    ]
