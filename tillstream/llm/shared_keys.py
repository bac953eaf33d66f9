"""Find hash keys shared by multiple texts, so deduplication can filter out unique text early."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tillstream.llm import parcels
from tillstream.llm.frames import text_key
from tillstream.llm.ragged import Ragged, run_lengths, is_run_start
from tillstream.llm.tasks import map_bytes, text_bytes

_KEYS_PER_GROUP = 1 << 20


def find_shared_keys(
    docs: DataFrame, extract_keys: Callable[[Ragged], Ragged], expected_keys: int
) -> DataFrame:
    """Return ``text_key`` and its ``shared`` keys for each text that has any. Exact duplicates count as one text.

    ``extract_keys`` returns the distinct, well-mixed 64-bit keys of each text in a slice. ``expected_keys``
    estimates the total key count and is only used to size the groups.

    Each slice emits a key to its primary group once, however many of its texts contain it. If several do,
    all occurrences are also sent to a group salted per slice, which avoids hot keys.
    """
    num_groups = parcels.choose_group_count(
        docs.sparkSession, expected_keys, _KEYS_PER_GROUP
    )

    def partition_keys(texts: Ragged, text_keys: pa.Array) -> dict:
        owners, rows = np.unique(text_keys.to_numpy(), return_index=True)
        keys_by_text = extract_keys(texts).take(rows)
        keys = keys_by_text.values
        order = np.argsort(keys)
        is_first = is_run_start(keys[order])
        text_counts = run_lengths(is_first)
        primary = np.sort(order[is_first])
        salted = np.sort(order[np.repeat(text_counts > 1, text_counts)])
        shuffle_keys = np.concatenate(
            [keys[primary], keys[salted] ^ owners[:1].view(np.uint64)]
        )
        emitted = np.concatenate([primary, salted])
        return parcels.pack(
            (shuffle_keys >> 8) % num_groups,
            key=keys[emitted].view(np.int64),
            owner=keys_by_text.spread(owners)[emitted],
        )

    # Sort so a retried task produces the same slices, even if a shuffle delivers its rows in a different order.
    texts = docs.select(text_bytes(), text_key()).sortWithinPartitions("text_key")
    packed_df = map_bytes(
        texts, partition_keys, parcels.grouped_array_schema(key="long", owner="long")
    )
    shared_df = parcels.apply_per_group(
        packed_df, _filter_shared_keys, "text_key long, key long"
    )
    return shared_df.groupBy("text_key").agg(collect_set("key").alias("shared"))


def _filter_shared_keys(key_column: pa.Array, owner_column: pa.Array) -> dict:
    order = np.argsort(key_column.to_numpy())
    keys = key_column.to_numpy()[order]
    owners = Ragged.of_lengths(
        owner_column.to_numpy()[order], run_lengths(is_run_start(keys))
    )
    is_shared = owners.spread(owners.reduce(np.minimum) != owners.reduce(np.maximum))
    return {"text_key": owners.values[is_shared], "key": keys[is_shared]}
