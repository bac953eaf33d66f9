"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic boosting fits one shallow tree to each term in turn. A tree over binned features is equivalent
to a lookup table, so a term's trees sum to a single table and scoring is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from tillstream.llm.labelled import prior_logit, sigmoid

_FEATURE_BINS, _PAIR_BINS = 128, 24
_MAX_LEAVES = 3
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histograms(
        self, bin_ids: np.ndarray, logits: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the stacked per-bin sums of residuals and Hessians."""
        probs = sigmoid(logits)
        stats = labels - probs, probs * (1 - probs)
        return np.stack(
            [
                np.bincount(bin_ids, stat, self.table.size).reshape(self.table.shape)
                for stat in stats
            ]
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]
    examples: int

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = 8,
    num_rounds: int = 100,
    learning_rate: float = 0.03,
) -> AdditiveModel:
    """Boost the main effects, then the ``num_pairs`` pairwise interactions that best explain the residuals."""
    intercept = prior_logit(labels)
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, (), len(labels))
    logits = np.full(len(labels), intercept)

    def boost(
        terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> list[Term]:
        bin_ids_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, bin_ids in zip(terms, bin_ids_by_term):
                update = learning_rate * fit_tree(
                    term.histograms(bin_ids, logits, labels)
                )
                np.add(term.table, update, out=term.table)
                np.add(logits, update.take(bin_ids), out=logits)
        return terms

    def score_pair(pair: Term) -> float:
        return _quadrant_gains(
            pair.histograms(pair.cells(samples), logits, labels)
        ).max()

    fine_edges, coarse_edges = (
        [_bin_edges(column, bins) for column in samples.T]
        for bins in (_FEATURE_BINS, _PAIR_BINS)
    )
    features = range(samples.shape[1])
    main_effects = boost(
        [Term.blank((feature,), fine_edges) for feature in features], _fit_interval_tree
    )
    ranked_pairs = sorted(
        (Term.blank(pair, coarse_edges) for pair in combinations(features, 2)),
        key=score_pair,
        reverse=True,
    )
    return AdditiveModel(
        intercept,
        (*main_effects, *boost(ranked_pairs[:num_pairs], _fit_quadrant_tree)),
        len(labels),
    )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each at the midpoint between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histograms: np.ndarray) -> np.ndarray:
    """Grow a best-first tree on a single feature and return the leaf value for each bin."""
    prefix_sums = np.pad(histograms.cumsum(axis=1), ((0, 0), (1, 0)))
    bounds = [0, histograms.shape[1]]
    for _ in range(_MAX_LEAVES - 1):
        gains = np.zeros(histograms.shape[1])
        for low, high in pairwise(bounds):
            left = prefix_sums[:, low:high] - prefix_sums[:, [low]]
            total = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low:high] = (
                _leaf_gain(left) + _leaf_gain(total - left) - _leaf_gain(total)
            )
        bounds = sorted({*bounds, int(gains.argmax())})
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, bounds])), np.diff(bounds))


def _quadrant_gains(histograms: np.ndarray) -> np.ndarray:
    """Return the four-leaf gain from splitting both features after each pair of bins."""
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return the leaf value for each pair of bins."""
    values = np.zeros(histograms.shape[1:])
    split_row, split_column = np.unravel_index(
        _quadrant_gains(histograms).argmax(), values.shape
    )
    for rows in (slice(split_row + 1), slice(split_row + 1, None)):
        for columns in (slice(split_column + 1), slice(split_column + 1, None)):
            values[rows, columns] = _leaf_value(
                histograms[:, rows, columns].sum(axis=(1, 2))
            )
    return values
