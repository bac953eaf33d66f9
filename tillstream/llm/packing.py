"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled with the longest chunks that fit. If space remains, its shortest chunk is replaced by
two unpacked chunks when that leaves less unused space. Only chunk lengths are shuffled to compute the assignment.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillstream.llm.frames import temp_column_name, with_struct_fields
from tillstream.llm.tasks import prepare_session
from tillstream.llm.tokenizing import ID_BYTES, WordCache, with_token_ids
from tillstream.sources.folders import materialize


def chunk_documents(
    docs: DataFrame, tokenizer: WordCache, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token. Only documents
    longer than ``capacity`` are split, into full chunks and a remainder. Each row is treated as a separate
    document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    step = capacity * ID_BYTES
    starts = sequence(lit(1), F.length("ids"), lit(step))
    exploded = posexplode(
        transform(starts, lambda start: substring("ids", start, step))
    ).alias("piece", "ids")
    chunks = with_token_ids(docs.select("doc_id", "text"), tokenizer, end_id).select(
        "doc_id", exploded
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_BYTES).cast("long")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` that lays them out contiguously from 0.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard`` rows. Each shard follows the overall
    length distribution, so packing shards independently costs about one partially filled sequence per shard.
    Duplicate rows are packed separately, and chunks of equal length are packed in stored order. A length
    outside the range 1 to ``capacity`` fails the job.
    """
    id_col = temp_column_name()
    struct_col = temp_column_name()
    indexed_df = materialize(
        chunks.withColumn(id_col, monotonically_increasing_id()), "pieces"
    )
    num_shards = max(1, -(-indexed_df.count() // pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(id_col)
        bin_ids, offsets = best_two_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = bin_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {id_col: shard[id_col], "sequence_id": sequence_ids, "offset": offsets}
        )

    prepare_session(chunks.sparkSession)
    sharded_df = indexed_df.select(
        id_col, "length", pmod(xxhash64(id_col), lit(num_shards)).alias("shard")
    )
    layout_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, f"{id_col} long, sequence_id long, offset long"
    )
    joined_df = indexed_df.join(
        layout_df.select(id_col, struct("sequence_id", "offset").alias(struct_col)),
        id_col,
    )
    return with_struct_fields(joined_df, col(struct_col)).drop(id_col, struct_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' ordered ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and its offset within that bin."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_id, items in enumerate(_fill_bins(lengths, capacity)):
        offset = 0
        for item in items:
            bin_ids[item], offsets[item] = bin_id, offset
            offset += lengths[item]
    return bin_ids, offsets


def _fill_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    pool = _ItemPool(lengths)
    while pool.longest_within(capacity):
        items, remaining = [], capacity
        while length := pool.longest_within(remaining):
            items.append(pool.take(length))
            remaining -= length
        shortest = lengths[items[-1]]
        if (
            remaining
            and len(items) > 1
            and sum(pair := pool.fullest_pair_within(remaining + shortest)) > shortest
        ):
            pool.put_back(items.pop(), shortest)
            items += map(pool.take, pair)
        yield items


class _ItemPool:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self._lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int:
        """Return the largest available length that fits in ``capacity``, or 0 if none does."""
        index = bisect_right(self._lengths, capacity)
        return self._lengths[index - 1] if index else 0

    def fullest_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items with the largest sum within ``capacity``, or ``()`` if no pair fits.

        Ties go to the most balanced pair, which saves short items for small gaps.
        """
        best_pair: tuple[int, ...] = ()
        for shorter in reversed(
            self._lengths[: bisect_right(self._lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if longer + shorter > sum(best_pair) and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best_pair = longer, shorter
                if sum(best_pair) == capacity:
                    break
        return best_pair

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self._lengths[bisect_left(self._lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self._lengths, length)
        self._items[length].append(item)
