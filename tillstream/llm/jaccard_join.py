"""Exact near-duplicate clustering using a pigeonhole set similarity join on word shingles (see ``pigeonhole``).

1. Identical shingle sets are deduplicated, and sets that share too few segments with others are pruned.
2. The remaining sets are stored in blocks of bounded size, with likely matches co-located, and indexed by
   their segments and each segment's single-token deletions. Blocks exchange their posting list lengths.
3. Each set allocates its probe budget to the shortest posting lists, which avoids boilerplate, and is verified
   within its block. It is sent once to each remote block it must probe, so pairs are never materialized as rows.
4. Each set probes the first block of each posting list first. This connects a large group in linear work, and
   other blocks are then probed only where a posting list still contains a set from another group.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm import parcels
from tillstream.llm.frames import temp_column_name, text_key, total, with_prefix_sum
from tillstream.llm.pigeonhole import PigeonholeScheme
from tillstream.llm.ragged import Ragged
from tillstream.llm.set_blocks import (
    SET_COLUMNS,
    IndexedBlock,
    TokenSets,
    lists_elsewhere,
)
from tillstream.llm.shared_keys import find_shared_keys
from tillstream.llm.tasks import make_binary_udf, text_bytes
from tillstream.llm.words import shingle_sets
from tillstream.operators.components import connected_components
from tillstream.operators.joins import join_summary
from tillstream.sources.folders import (
    repartition_by_size,
    materialize_and_clean_shuffles,
)

BLOCK_SHINGLES = 1 << 18

# Fixed overhead added to each set's shingle count, which bounds the number of tiny sets in a block.
_MIN_SET_WEIGHT = 64
_BLOCKS_PER_ROW = 256
_SIGNATURES_PER_GROUP = 500_000
_SHINGLES_PER_FILE = 4_000_000
_PROBES_PER_FILE = 50_000
_PROFILE_SCHEMA = "n_shingles long, set_key binary, min_token long, needed array<struct<parity: long, segments: long>>"
_SUMMARY_SCHEMA = parcels.grouped_array_schema(
    block="long",
    signature="long",
    is_segment="boolean",
    segments="int",
    deletions="int",
)
_REMOTE_LISTS_SCHEMA = "block long, list long, far_length long, first_block long"
_OUTCOME_SCHEMA = "set_id long, label long, root long, links long"
_PROBE_SCHEMA = "set_id long, label long, links long, lists array<long>, first_blocks array<long>, listed_on array<long>"


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a
    shorter document is a single shingle. Two documents are linked if the Jaccard similarity of their shingle
    sets is at least ``threshold``. A null or wordless text has no shingles and no links. Rows with the same
    id are separate documents. A row with a null id is linked as usual but never supplies the ``component_id``.

    ``count_links`` adds ``n_links``, the number of other documents linked to each document. This requires
    verifying every similar pair of distinct texts, which grouping alone does not.
    """
    grouped = _assign_groups(
        docs,
        shingle_words,
        _SetSimilarityJoin(PigeonholeScheme(threshold), count_links, block_shingles),
    )
    return grouped.select(
        "row_key.doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each of the ``similarity_groups``.

    Rows without words are kept, but rows with the same id and text are always deduplicated.
    """
    grouped = _assign_groups(
        docs, shingle_words, _SetSimilarityJoin(PigeonholeScheme(threshold))
    )
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    min_id_rows = grouped.where(col("row_key.doc_id").eqNullSafe(col("component_id")))
    keys_to_keep = (
        min_id_rows.groupBy("group")
        .agg(F.min("row_key").alias(key_col))
        .select(key_col)
    )
    keys_to_keep = materialize_and_clean_shuffles(
        repartition_by_size(keys_to_keep, docs.count()), "kept"
    )
    window = Window.partitionBy(key_col).orderBy(key_col)
    numbered = docs.withColumn(key_col, _row_key()).withColumn(
        row_num_col, row_number().over(window)
    )
    return (
        numbered.where(col(row_num_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _row_key() -> Column:
    return struct(col("doc_id").cast("long").alias("doc_id"), text_key()).alias(
        "row_key"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, similarity_join: _SetSimilarityJoin
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, ``n_links``, opaque ``group`` key and ``component_id``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    profiles = materialize_and_clean_shuffles(
        _compute_set_profiles(docs, shingle_words, similarity_join.scheme), "profiles"
    )
    candidates = _find_candidate_sets(
        docs, profiles, shingle_words, similarity_join.scheme
    )
    sets = repartition_by_size(
        _get_candidate_shingles(docs, candidates, shingle_words),
        total(candidates, "room"),
        _SHINGLES_PER_FILE,
    )
    sets = materialize_and_clean_shuffles(sets, "sets")
    labels = candidates.join(similarity_join.run(sets), "set_id").select(
        "set_key", "label", "links"
    )
    # Unlabelled rows are grouped by their set key, and rows without shingles by their row key.
    group_key = struct(
        "label",
        when(col("label").isNull(), col("set_key")).alias("set_key"),
        when(col("n_shingles") == 0, col("row_key")).alias("row_key"),
    )
    n_links = when(
        col("n_shingles") > 0, col("count") - 1 + zeroifnull("links")
    ).otherwise(0)
    set_stats = profiles.groupBy("set_key").count().join(labels, "set_key", "left")
    grouped = join_summary(profiles, set_stats, ["set_key"])
    grouped = grouped.select(
        "row_key", "n_shingles", n_links.alias("n_links"), group_key.alias("group")
    )
    return join_summary(
        grouped,
        grouped.groupBy("group").agg(F.min("row_key.doc_id").alias("component_id")),
        ["group"],
    )


def _compute_set_profiles(
    docs: DataFrame, shingle_words: int, scheme: PigeonholeScheme
) -> DataFrame:
    """Compute each row's set size, 128-bit set hash, minimum token and the number of segments a match must share."""

    def compute_profiles(texts: Ragged) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        bands = scheme.bands(sets.lengths)
        min_segments = scheme.fewest_equal_segments(
            bands.spread(sets.lengths), bands.values
        )
        required_overlap = pa.StructArray.from_arrays(
            [bands.values % 2, min_segments], ["parity", "segments"]
        )
        fields = {
            "n_shingles": sets.lengths,
            "set_key": [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            "min_token": sets.reduce(np.minimum, np.uint64).view(np.int64),
            "needed": bands.holding(required_overlap).to_lists(),
        }
        return pa.record_batch(fields).to_struct_array()

    profile = make_binary_udf(docs.sparkSession, compute_profiles, _PROFILE_SCHEMA)(
        text_bytes()
    )
    return docs.select(_row_key(), profile.alias("profile")).select(
        "row_key", "profile.*"
    )


def _find_candidate_sets(
    docs: DataFrame, rows: DataFrame, shingle_words: int, scheme: PigeonholeScheme
) -> DataFrame:
    """Return one row per set that may have a match. ``set_id`` is the total weight (``room``) of all preceding sets.

    Sets are ordered by their minimum token, which similar sets usually share.
    """

    def compute_segment_keys(texts: Ragged) -> Ragged:
        """Return each text's segment keys. The lowest bit distinguishes a set's two bands."""
        segments = scheme.cut(shingle_sets(texts, shingle_words))
        keys = segments.signatures.values << 1 | segments.signatures.spread(
            segments.by_set.values.view(np.uint64) & 1
        )
        return segments.signatures.holding(keys).regroup(segments.by_set.offsets)

    shared_keys = find_shared_keys(
        docs, compute_segment_keys, total(rows, "n_shingles") // 2
    )
    odd_band_count = size(F.filter("shared", lambda key: key.bitwiseAND(1) == 1))
    counts = shared_keys.select(
        "text_key",
        array(size("shared") - odd_band_count, odd_band_count).alias("found"),
    )
    with_counts = join_summary(
        rows.select("*", "row_key.text_key"), counts, ["text_key"]
    )
    candidates = with_counts.where(
        exists("needed", lambda band: col("found")[band["parity"]] >= band["segments"])
    )
    by_set = candidates.groupBy("set_key", "min_token", "n_shingles")
    sets = by_set.agg(F.min("row_key").alias("row_key"), count("*").alias("copies"))
    weighted_sets = sets.withColumn("room", col("n_shingles") + _MIN_SET_WEIGHT)
    return with_prefix_sum(
        weighted_sets, ["min_token", "set_key"], "room", "set_id", rows.count()
    )


def _get_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def encode_shingles(texts: Ragged) -> pa.Array:
        return shingle_sets(texts, shingle_words).to_binary()

    # Candidates grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    texts = docs.select(_row_key(), text_bytes().alias("content")).join(
        candidates.hint("shuffle_hash"), "row_key"
    )
    texts = texts.dropDuplicates(["set_id"])
    tokens = make_binary_udf(docs.sparkSession, encode_shingles, "binary")("content")
    return texts.select("set_id", "room", "copies", tokens.alias("tokens"))


@dataclass(frozen=True)
class _SetSimilarityJoin:
    """Similarity self-join over materialized sets with ``set_id``, ``room``, ``copies`` and binary ``tokens``."""

    scheme: PigeonholeScheme
    count_links: bool = False
    block_shingles: int = BLOCK_SHINGLES

    def run(self, sets: DataFrame) -> DataFrame:
        """Return each ``set_id`` with its connected component ``label`` and, if counted, its number of ``links``."""
        probes = repartition_by_size(
            self._join_within_blocks(sets), sets.count(), _PROBES_PER_FILE
        )
        probes = materialize_and_clean_shuffles(probes, "probes")
        first_targets = probes.select(
            "set_id",
            explode(array_remove("first_blocks", self._block())).alias("block"),
        )
        probes = self._visit(first_targets, sets, probes)
        remaining_targets = materialize_and_clean_shuffles(
            repartition_by_size(self._other_visits(probes), sets.count()), "visits"
        )
        return self._visit(remaining_targets, sets, probes)

    def _block(self) -> Column:
        return expr(f"set_id div {self.block_shingles}")

    def _join_within_blocks(self, sets: DataFrame) -> DataFrame:
        """Compute each set's block-local ``label`` and ``links``, plus the metadata for cross-block probing.

        ``lists`` holds the posting lists the set must probe in other blocks, ``first_blocks`` the first
        blocks of those lists, and ``listed_on`` the shared posting lists that contain the set.
        """
        num_groups = parcels.choose_group_count(
            sets.sparkSession, total(sets, "room"), _SIGNATURES_PER_GROUP
        )

        def summarize_block(rows: pa.Table) -> pa.Table:
            summary = IndexedBlock(self.scheme, TokenSets.of(rows)).summary()
            block_ids = np.full(len(summary["signature"]), rows["block"][0].as_py())
            return pa.table(
                parcels.pack(
                    summary["signature"] % num_groups, block=block_ids, **summary
                )
            )

        def join_block(rows: pa.Table, remote_lists: pa.Table) -> pa.Table:
            block = IndexedBlock(self.scheme, TokenSets.of(rows))
            shared_lists = remote_lists["list"].combine_chunks()
            lists = block.allocate(
                shared_lists, remote_lists["far_length"].combine_chunks()
            )
            result = block.link(block.sets, lists, self.count_links)
            list_stats = remote_lists.take(pc.index_in(lists.values, shared_lists))
            is_remote = list_stats["far_length"].fill_null(0).to_numpy() > 0
            first_blocks = (
                lists.holding(list_stats["first_block"].fill_null(0).to_numpy())
                .where(is_remote)
                .distinct()
            )
            return pa.table(
                {
                    "set_id": block.sets.ids,
                    "label": result["root"][: len(rows)],
                    "links": pc.add(
                        result["links"][: len(rows)], result["links"][len(rows) :]
                    ),
                    "lists": lists.where(is_remote).to_lists(),
                    "first_blocks": first_blocks.to_lists(),
                    "listed_on": block.postings(shared_lists.to_numpy()).to_lists(),
                }
            )

        singletons = sets.withColumns({"block": self._block(), "label": col("set_id")})
        summaries = _group_sets_by(singletons, ["block"]).applyInArrow(
            summarize_block, _SUMMARY_SCHEMA
        )
        remote_lists = parcels.apply_per_group(
            summaries, lists_elsewhere, _REMOTE_LISTS_SCHEMA
        )
        return (
            _group_sets_by(singletons, ["block"])
            .cogroup(remote_lists.groupBy("block"))
            .applyInArrow(join_block, _PROBE_SCHEMA)
        )

    def _other_visits(self, probes: DataFrame) -> DataFrame:
        """Return the unprobed (``set_id``, ``block``) pairs where the set's posting lists have candidates to verify.

        A posting list's pending blocks are the same for every set in a group, so they are computed once per group
        and joined to each set as one row per bucket of blocks (``shelf``), however many other groups share the list.
        """

        def needs_probe(entry: Column) -> Column:
            return lit(self.count_links) | ~col("label").eqNullSafe(entry["sole_label"])

        lookups = probes.select("set_id", "label", explode("lists").alias("list"))
        postings = probes.select(
            self._block().alias("block"), "label", explode("listed_on").alias("list")
        )
        sole_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
            "sole_label"
        )
        block_labels = postings.groupBy("list", "block").agg(sole_label)
        bucket = expr(f"block div {_BLOCKS_PER_ROW}").alias("shelf")
        buckets = block_labels.groupBy("list", bucket).agg(
            collect_list(struct("block", "sole_label")).alias("parts")
        )
        blocks = sort_array(F.filter("parts", needs_probe)["block"]).alias("blocks")
        by_group = join_summary(
            lookups.select("list", "label").distinct(), buckets, ["list"]
        )
        pending_buckets = by_group.select("list", "label", "shelf", blocks).where(
            size("blocks") > 0
        )
        by_bucket = join_summary(lookups, pending_buckets, ["list", "label"]).groupBy(
            "set_id", "shelf"
        )
        pending_blocks = by_bucket.agg(
            array_distinct(flatten(collect_set("blocks"))).alias("blocks")
        )
        unprobed = explode(
            array_except("blocks", array_append("first_blocks", self._block()))
        ).alias("block")
        return pending_blocks.join(
            probes.select("set_id", "first_blocks"), "set_id"
        ).select("set_id", unprobed)

    def _visit(
        self, targets: DataFrame, sets: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Probe the target blocks and return updated ``probes``. Hot blocks are replicated across salted tasks."""
        if targets.isEmpty():
            return probes
        labelled_sets = sets.join(probes.select("set_id", "label", "lists"), "set_id")
        by_block = targets.join(sets, "set_id").groupBy("block")
        task_counts = by_block.agg(
            ceil(F.sum("room") / self.block_shingles).alias("tasks")
        )
        probe_side = join_summary(targets, task_counts, ["block"]).join(
            labelled_sets, "set_id"
        )
        probe_side = probe_side.withColumn("task", pmod(xxhash64("set_id"), "tasks"))
        build_side = labelled_sets.withColumn("block", self._block()).join(
            task_counts, "block"
        )
        build_side = build_side.withColumn(
            "task", explode(sequence(lit(0), col("tasks") - 1))
        )

        def probe_block(probe_rows: pa.Table, rows: pa.Table) -> pa.Table:
            block = IndexedBlock(self.scheme, TokenSets.of(rows))
            return block.link(
                TokenSets.of(probe_rows),
                Ragged.from_lists(probe_rows["lists"]),
                self.count_links,
            )

        cogrouped = _group_sets_by(probe_side, ["block", "task"], "lists").cogroup(
            _group_sets_by(build_side, ["block", "task"])
        )
        results = materialize_and_clean_shuffles(
            repartition_by_size(
                cogrouped.applyInArrow(probe_block, _OUTCOME_SCHEMA), sets.count()
            ),
            "outcomes",
        )
        roots = connected_components(results.select("label", "root")).toDF(
            "label", "root"
        )
        link_counts = results.groupBy("set_id").agg(F.sum("links").alias("found"))
        merged = join_summary(
            probes.join(link_counts, "set_id", "left"), roots, ["label"], "left"
        )
        updates = {
            "label": coalesce("root", "label"),
            "links": col("links") + zeroifnull("found"),
        }
        updated = merged.withColumns(updates).select(probes.columns)
        return materialize_and_clean_shuffles(
            repartition_by_size(updated, sets.count(), _PROBES_PER_FILE), "probes"
        )


def _group_sets_by(rows: DataFrame, keys: list[str], *extra_cols: str) -> GroupedData:
    """Group sets by ``keys``, re-aliasing the columns so that two groupings of the same DataFrame can be cogrouped."""
    return rows.select(
        *[col(name).alias(name) for name in (*keys, *SET_COLUMNS, *extra_cols)]
    ).groupBy(*keys)
