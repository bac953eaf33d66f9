"""A partitioned word-level suffix tree, based on Mansour, Allam, Skiadopoulos and Kalnis, "ERA" (2011).

Suffixes are partitioned by variable-length prefixes: a prefix is extended by a word while too many suffixes
share it. Each prefix defines a subtree, and subtrees are assigned to groups that fit in a task's memory. Only
the top ``depth`` levels are needed, since all suffixes below a node at that depth share that many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, length

from tillstream.llm import parcels
from tillstream.llm.frames import total
from tillstream.llm.ragged import Ragged, run_lengths, is_run_start
from tillstream.llm.tasks import map_bytes
from tillstream.llm.words import Words, mix64, window_starts

# Caps the broadcast table of hot prefixes, which takes 8 bytes per entry.
MAX_CROWDED_PREFIXES = 4_000_000

_BYTES_PER_WORD = 16
_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_FULL_PREFIX = 16
_EQUAL_SUFFIXES_PER_SLICE = 4
_SUFFIX_BYTES_PER_SLICE = 8 << 20
_SUFFIX_SCHEMA = parcels.grouped_array_schema(
    doc_id="long", text_key="long", position="int", suffixes="binary"
)


def find_duplicate_positions(
    passages: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Find suffixes whose first ``depth`` words also occur in a document with a smaller id.

    ``passages`` has the binary ``passage``, its document's ``doc_id`` and ``text_key``, its ``start`` word
    offset in that document, and its number of ``suffixes`` of at least ``depth`` words.

    Returns the ``doc_id``, ``text_key`` and ``position`` of each suffix. A row may appear twice.
    """
    spark = passages.sparkSession
    num_suffixes = total(passages, "suffixes")
    # Weight suffixes by size: in scripts without spaces a word is a whole line, so its suffix takes far more memory.
    word_bytes = length("passage") / (col("suffixes") + depth - 1)
    weighted_count = total(
        passages.withColumn(
            "room", col("suffixes") * ceil(word_bytes / _BYTES_PER_WORD)
        ),
        "room",
    )
    num_groups = parcels.choose_group_count(spark, weighted_count, suffixes_per_group)
    passages = passages.select("passage", "doc_id", "text_key", "start")
    limit = max(
        _SAMPLES_PER_FULL_PREFIX, num_suffixes // (num_groups * _PREFIXES_PER_GROUP)
    )
    hot_prefixes = spark.sparkContext.broadcast(
        find_hot_prefixes(passages, depth, limit)
    )

    def pack_suffixes(
        texts: Ragged, doc_ids: pa.Array, text_keys: pa.Array, starts: pa.Array
    ) -> dict:
        words = Words.of(texts)
        suffix_starts = window_starts(words.starts, depth)
        suffix_doc_ids = suffix_starts.spread(doc_ids.to_numpy())
        keys = suffix_starts.spread(text_keys.to_numpy())
        positions = (
            suffix_starts.spread(starts.to_numpy()) + suffix_starts.positions()
        ).astype(np.int32)
        emitted, subtree_keys = partition_suffixes(
            words, depth, hot_prefixes.value, suffix_doc_ids
        )
        excerpts = words.excerpts(
            suffix_starts.values[emitted], np.full(len(emitted), depth)
        ).to_binary()
        metadata = {
            "doc_id": suffix_doc_ids[emitted],
            "text_key": keys[emitted],
            "position": positions[emitted],
        }
        packed = parcels.pack(subtree_keys % num_groups, **metadata, suffixes=excerpts)
        return packed | {"suffixes": _compress(packed["suffixes"])}

    def find_duplicate_leaves(
        doc_ids: pa.Array, text_keys: pa.Array, positions: pa.Array, texts: pa.Array
    ) -> dict:
        leaves = find_max_depth_nodes(
            Words.of(_decompress(texts)).symbols().values.reshape(-1, depth)
        )
        leaf_doc_ids = leaves.holding(doc_ids.to_numpy()[leaves.values])
        duplicates = leaves.values[
            leaf_doc_ids.values > leaf_doc_ids.spread(leaf_doc_ids.reduce(np.minimum))
        ]
        return {
            "doc_id": doc_ids.take(duplicates),
            "text_key": text_keys.take(duplicates),
            "position": positions.take(duplicates),
        }

    packed_df = map_bytes(
        passages,
        pack_suffixes,
        _SUFFIX_SCHEMA,
        max(1, _SUFFIX_BYTES_PER_SLICE // depth),
    )
    return parcels.apply_per_group(
        packed_df, find_duplicate_leaves, "doc_id long, text_key long, position int"
    )


def find_hot_prefixes(passages: DataFrame, depth: int, limit: int) -> np.ndarray | None:
    """Return the sorted hashes of prefixes shared by more than ``limit`` suffixes, or None if there are too many.

    Hot prefixes only affect where a subtree is built, never its contents, so sampled counts are sufficient.
    """
    sample_interval = max(1, limit // _SAMPLES_PER_FULL_PREFIX)

    def sample_prefixes(texts: Ragged, doc_ids: pa.Array) -> dict:
        hashes = Words.of(texts).hashes()
        suffix_starts = window_starts(hashes, depth)
        sample_hashes = mix64(
            suffix_starts.spread(mix64(doc_ids.to_numpy()))
            + suffix_starts.values.view(np.uint64)
        )
        prefixes = _prefix_hashes(
            hashes.values,
            suffix_starts.values[sample_hashes % sample_interval == 0],
            depth,
        )
        return {"prefix": np.concatenate(list(prefixes)).view(np.int64)}

    counts = (
        map_bytes(passages.select("passage", "doc_id"), sample_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
    )
    hot_prefixes = (
        counts.where(col("count") * sample_interval > limit)
        .select("prefix")
        .limit(MAX_CROWDED_PREFIXES + 1)
        .toArrow()
    )
    return (
        np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
        if len(hot_prefixes) <= MAX_CROWDED_PREFIXES
        else None
    )


def find_max_depth_nodes(suffixes: np.ndarray) -> Ragged:
    """Return the leaves under each internal node at maximum depth, given suffixes as rows of symbols.

    The tree is built level by level. Each node's leaves are sorted by their next symbol, and each run of
    equal symbols becomes a child. Children with a single leaf are unique and are pruned.
    """
    alphabet_size = int(suffixes.max(initial=0)) + 1
    nodes = Ragged.of_lengths(np.arange(len(suffixes)), [len(suffixes)])
    for symbols in suffixes.T:
        branches = nodes.row_numbers() * alphabet_size + symbols[nodes.values]
        order = np.argsort(branches)
        sizes = run_lengths(is_run_start(branches[order]))
        nodes = Ragged.of_lengths(
            nodes.values[order[np.repeat(sizes > 1, sizes)]], sizes[sizes > 1]
        )
    return nodes


def _compress(suffixes: pa.Array) -> pa.Array:
    """Compress each suffix list into a single-element list. Suffixes have equal word counts, so no offsets are stored."""
    compressed = list(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            pc.binary_join(suffixes, b" ").to_pylist(),
        )
    )
    return Ragged(
        pa.array(compressed, pa.binary()), np.arange(len(compressed) + 1)
    ).to_lists()


def _decompress(compressed: pa.Array) -> Ragged:
    return Ragged.from_binary(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
            pa.binary(),
        )
    )


def _prefix_hashes(
    word_hashes: np.ndarray, suffix_starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the prefixes at ``suffix_starts`` for each length from 1 to ``depth`` words."""
    prefixes = np.zeros(len(suffix_starts), np.uint64)
    for offset in range(depth):
        prefixes = mix64(prefixes + word_hashes[suffix_starts + offset])
        yield prefixes


def partition_suffixes(
    words: Words, depth: int, hot_prefixes: np.ndarray | None, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a slice's suffixes to subtrees by shortest non-hot prefix, returning suffix indexes and subtree keys.

    If ``hot_prefixes`` is None, every prefix is treated as hot. No prefix can split suffixes that are equal
    to full depth. If a slice has many of these, they go to a subtree salted per slice, and only those with
    the smallest document id also go to the unsalted subtree.
    """
    suffix_starts = window_starts(words.starts, depth).values
    subtree_keys = np.zeros(len(suffix_starts), np.uint64)
    active = np.arange(len(suffix_starts))
    for prefixes in _prefix_hashes(words.hashes().values, suffix_starts, depth):
        subtree_keys[active] = candidates = prefixes[active]
        if hot_prefixes is not None:
            active = active[
                np.searchsorted(hot_prefixes, candidates, "right")
                > np.searchsorted(hot_prefixes, candidates)
            ]
    order = np.argsort(prefixes)
    ids_by_prefix = Ragged.of_lengths(
        doc_ids[order], run_lengths(is_run_start(prefixes[order]))
    )
    needs_salt = ids_by_prefix.spread(ids_by_prefix.lengths > _EQUAL_SUFFIXES_PER_SLICE)
    min_doc_ids = ids_by_prefix.spread(ids_by_prefix.reduce(np.minimum))
    emitted = np.concatenate(
        [order[~needs_salt | (ids_by_prefix.values == min_doc_ids)], order[needs_salt]]
    )
    shuffle_keys = subtree_keys[emitted]
    shuffle_keys[len(emitted) - needs_salt.sum() :] ^= mix64(min_doc_ids[needs_salt])
    # Adjacent suffixes overlap, so they compress best in text order.
    text_order = np.argsort(emitted)
    return emitted[text_order], shuffle_keys[text_order]
