"""Per-block steps of the set similarity join: index the sets, select posting lists to probe, and verify exactly.

A segment is indexed by its signature. A deletion (a segment minus one token) uses its signature's bitwise complement.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.pigeonhole import PigeonholeScheme
from tillstream.llm.ragged import Ragged, concat_ranges, run_lengths, is_run_start

SET_COLUMNS = ("set_id", "copies", "label", "tokens")


@dataclass(frozen=True)
class TokenSets:
    """Distinct token sets, each with its document count and current connected component label."""

    ids: np.ndarray
    copies: np.ndarray
    labels: np.ndarray
    tokens: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> TokenSets:
        numeric_columns = (table[name].to_numpy() for name in SET_COLUMNS[:-1])
        return cls(
            *numeric_columns,
            Ragged.from_binary(table["tokens"].combine_chunks()).view(np.uint64),
        )


class IndexedBlock:
    """A block of token sets with an inverted index of their signatures."""

    def __init__(self, scheme: PigeonholeScheme, sets: TokenSets):
        self.sets = sets
        self._scheme = scheme
        self._cuts = scheme.cut(sets.tokens)
        self._segments, self._deletions = (
            signatures.holding(signatures.values.view(np.int64))
            for signatures in (self._cuts.signatures, self._cuts.deletions())
        )
        own_band_rows = np.flatnonzero(self._cuts.is_own_band)
        segments = self._segments.take(own_band_rows)
        deletions = self._deletions.take(own_band_rows)
        keys = np.concatenate([segments.values, ~deletions.values])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._listed = np.concatenate(
            [segments.row_numbers(), deletions.row_numbers()]
        )[order]

    def summary(self) -> dict[str, np.ndarray]:
        """Return each distinct signature, whether it belongs to a full segment, and its two posting list lengths."""
        signatures = np.sort(
            np.concatenate([self._segments.values, self._deletions.values])
        )
        signatures = signatures[is_run_start(signatures)]
        is_segment = np.zeros(len(signatures), bool)
        is_segment[np.searchsorted(signatures, self._segments.values)] = True
        lengths = {
            "segments": self._lengths(signatures),
            "deletions": self._lengths(~signatures),
        }
        return {"signature": signatures, "is_segment": is_segment, **lengths}

    def allocate(self, remote_keys: pa.Array, remote_lengths: pa.Array) -> Ragged:
        """Select the posting lists each set must probe, given the lengths of shared lists in other blocks.

        Each segmentation greedily allocates its probe budget to the units that add the fewest candidates.
        """
        segments = self._segments
        num_segments = len(self._segments.values)
        keys = np.concatenate(
            [segments.values, ~segments.values, self._deletions.values]
        )
        units = np.concatenate(
            [np.arange(2 * num_segments), num_segments + self._cuts.slots]
        )
        candidate_counts = (
            self._lengths(keys)
            + remote_lengths.take(pc.index_in(keys, remote_keys))
            .fill_null(0)
            .to_numpy()
        )
        candidate_counts[:num_segments] -= segments.spread(self._cuts.is_own_band)
        costs = np.bincount(units, candidate_counts, 2 * num_segments)
        # A segment's second unit requires its first, so it must never cost less.
        costs[num_segments:] = np.maximum(costs[num_segments:], costs[:num_segments])
        by_cost = Ragged.of_lengths(
            np.lexsort((costs, np.tile(segments.row_numbers(), 2))),
            2 * segments.lengths,
        )
        is_allocated = np.empty(2 * num_segments, bool)
        is_allocated[by_cost.values] = by_cost.positions() < by_cost.spread(
            self._scheme.units(self._cuts)
        )
        selected = np.flatnonzero(is_allocated[units] & (candidate_counts > 0))
        return self._by_set(
            segments.spread(self._cuts.by_set.row_numbers())[
                units[selected] % num_segments
            ],
            keys[selected],
        )

    def postings(self, keys: np.ndarray) -> Ragged:
        """Return, for each set, the given keys whose posting lists contain it."""
        indexes = self._find(keys)
        return self._by_set(self._listed[indexes], self._keys[indexes])

    def link(
        self, probes: TokenSets, probe_keys: Ragged, count_links: bool
    ) -> pa.Table:
        """Verify probes against the sets in their posting lists. Return one row per indexed set, then one per probe.

        Each row has the ``set_id``, its ``label``, and ``root``, the smallest label it is now connected to.
        With ``count_links``, ``links`` is the number of similar documents found. Otherwise, candidates that are
        already connected are skipped, so a dense cluster needs only a few comparisons per member.
        """
        num_indexed = len(self.sets.ids)
        labels, nodes = np.unique(
            np.concatenate([self.sets.labels, probes.labels]), return_inverse=True
        )
        roots = np.arange(len(labels))
        links = np.zeros(len(nodes), np.int64)
        for probe in np.flatnonzero(probe_keys.lengths):
            node = nodes[num_indexed + probe]
            tokens = probes.tokens[probe]
            batch_size = 8
            pending = self._candidates(
                probe_keys[probe], probes.ids[probe], len(tokens)
            )
            while len(
                pending := pending[count_links | (roots[nodes[pending]] != roots[node])]
            ):
                matches = self._similar(pending[:batch_size], tokens)
                merged_roots = np.append(roots[nodes[matches]], roots[node])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
                if count_links:
                    links[matches] += probes.copies[probe]
                    links[num_indexed + probe] += self.sets.copies[matches].sum()
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
        set_ids = np.concatenate([self.sets.ids, probes.ids])
        return pa.table(
            {
                "set_id": set_ids,
                "label": labels[nodes],
                "root": labels[roots[nodes]],
                "links": links,
            }
        )

    def _lengths(self, keys: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._keys, keys, "right")
            - np.searchsorted(self._keys, keys)
        ).astype(np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        return concat_ranges(np.searchsorted(self._keys, keys), self._lengths(keys))

    def _by_set(self, rows: np.ndarray, values: np.ndarray) -> Ragged:
        return Ragged.of_lengths(
            values[np.argsort(rows)], np.bincount(rows, minlength=len(self.sets.ids))
        )

    def _candidates(self, keys: np.ndarray, set_id: int, size: int) -> np.ndarray:
        """Return the sets in these posting lists that precede the probe by (size, id) and pass the length filter."""
        sizes = self.sets.tokens.lengths
        in_postings = np.zeros(len(sizes), bool)
        in_postings[self._listed[self._find(keys)]] = True
        precedes_probe = (sizes < size) | (sizes == size) & (self.sets.ids < set_id)
        return np.flatnonzero(
            in_postings & precedes_probe & self._scheme.is_similar(sizes, sizes, size)
        )

    @cached_property
    def _numbered_tokens(self) -> tuple[np.ndarray, Ragged]:
        vocabulary, token_ids = np.unique(self.sets.tokens.values, return_inverse=True)
        return vocabulary, self.sets.tokens.holding(token_ids)

    def _similar(self, candidates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to ``tokens`` meets the threshold."""
        vocabulary, encoded_sets = self._numbered_tokens
        indexes = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[indexes[vocabulary[indexes] == tokens]] = True
        candidate_tokens = encoded_sets.take(candidates)
        overlaps = candidate_tokens.holding(in_probe[candidate_tokens.values]).reduce(
            np.add
        )
        return candidates[
            self._scheme.is_similar(overlaps, candidate_tokens.lengths, len(tokens))
        ]


def lists_elsewhere(
    block: pa.Array, signature: pa.Array, is_segment: pa.Array, *lengths: pa.Array
) -> dict:
    """Compute cross-block posting list statistics from all blocks' summaries for a group of signatures.

    Each row has a ``block``, a shared ``list``, its total length in other blocks (``far_length``), and the
    ``first_block`` with a posting in it. A deletion can only match a full segment.
    """
    order = np.argsort(signature.to_numpy())
    signatures = signature.to_numpy()[order]
    blocks = Ragged.of_lengths(
        block.to_numpy()[order], run_lengths(is_run_start(signatures))
    )
    segment_counts = blocks.holding(
        is_segment.to_numpy(zero_copy_only=False)[order]
    ).reduce(np.add)
    parts = []
    for keys, local_lengths in zip(
        (signatures, ~signatures), (column.to_numpy()[order] for column in lengths)
    ):
        totals = blocks.holding(local_lengths).reduce(np.add)
        first_blocks = blocks.holding(
            np.where(local_lengths > 0, blocks.values, blocks.values.max())
        ).reduce(np.minimum)
        is_shared = blocks.spread(
            (blocks.lengths > 1) & (segment_counts > 0) & (totals > 0)
        )
        columns = (
            blocks.values,
            keys,
            blocks.spread(totals) - local_lengths,
            blocks.spread(first_blocks),
        )
        parts.append([column[is_shared] for column in columns])
    return dict(
        zip(
            ("block", "list", "far_length", "first_block"),
            map(np.concatenate, zip(*parts)),
        )
    )
