"""Read and write a corpus as files of range-coded token ids, in ascending ``doc_id`` order.

Each row stores one block of whole documents (see ``range_coder``) with their document ids and lengths.
Parquet is only the container format: it provides atomic commits under task retries on any file system,
and lets readers load the lengths without the token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillstream.llm.frames import partition_offset, text_key
from tillstream.llm.ragged import Ragged
from tillstream.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillstream.llm.tasks import map_batches, slice_batches, text_bytes
from tillstream.llm.tokenizing import WordCache

_BLOCK_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are few, large and already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: WordCache,
    end_id: int,
    block_tokens: int = 3_000_000,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``path``, which must not exist yet.

    Null text is treated as empty. All rows are written: null document ids sort first, and ties are broken
    by text hash. A block is flushed at the first document boundary at or after ``block_tokens`` tokens.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for texts, doc_ids in slice_batches(batches):
            token_ids = broadcast_tokenizer.value.encode(texts, end_id)
            yield from (
                (doc_id, token_ids[row])
                for row, doc_id in enumerate(doc_ids.to_pylist())
            )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, start, end = [], 0, 0
        for doc_id, token_ids in tokenize_documents(batches):
            buffer.append((doc_id, token_ids))
            end += len(token_ids)
            if end - start >= block_tokens:
                yield _block(buffer, start)
                buffer, start = [], end
        if buffer:
            yield _block(buffer, start)

    texts_df = docs.select(
        text_bytes().alias("content"), col("doc_id").cast("long"), text_key()
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "text_key").sortWithinPartitions(
        "doc_id", "text_key"
    )
    blocks = map_batches(sorted_df.drop("text_key"), encode_partition, _BLOCK_SCHEMA)
    blocks.withColumn("shard", spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``.

    A corrupt block fails the job. Files written from an empty corpus yield no rows.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(path)
    start = col("start") + partition_offset(blocks, "shard", "n_tokens")
    return map_batches(
        blocks.select(start.alias("start"), "doc_ids", "lengths", "coded"),
        _decode_blocks,
        _DOCUMENT_SCHEMA,
    )


def _block(
    documents: list[tuple[int | None, np.ndarray]], start: int
) -> pa.RecordBatch:
    """Encode documents as a single block row. ``start`` is the token offset within the shard."""
    doc_ids, token_arrays = zip(*documents)
    token_ids = np.concatenate(token_arrays)
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [list(map(len, token_arrays))],
            "coded": [encode_block(token_ids)],
        }
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, encoded in zip(*batch.columns):
            token_ids = Ragged.of_lengths(
                decode_block(encoded.as_py()), lengths.values.to_numpy()
            )
            if token_ids.offsets[-1] != len(token_ids.values):
                raise CorruptBlockError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            starts = start.as_py() + token_ids.starts
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": starts,
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binary(),
                }
            )
