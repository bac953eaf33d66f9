"""Maximum inner product search using randomly rotated 1-bit quantization (Gao and Long, "RaBitQ", 2024).

Each vector is encoded as the sign bits of its rotated residual from the nearest centroid, plus three
correction factors. These give an unbiased estimate of any inner product and an error bound. Exact scores
are computed only for vectors whose upper bound reaches the query's top exact scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillstream.llm.ragged import Ragged, run_lengths, is_run_start
from tillstream.llm.tasks import map_batches
from tillstream.sources.folders import materialize

_CODES_SCHEMA = "vec_id long, embedding array<double>, cell int, bits binary, scale double, shift double, spread double"
_KMEANS_ITERATIONS = 8
_QUERIES_PER_BATCH = 64
_ELEMENTS_PER_BATCH = 1 << 20
_SINGLE_ROUNDING, _DOUBLE_ROUNDING = 1e-4, 1e-14


@dataclass(frozen=True)
class Quantizer:
    """A quantizer defined by centroids and a random rotation of the space zero-padded to ``code_bits`` dimensions."""

    centres: np.ndarray
    code_bits: int
    seed: int

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit vectors and the original norms."""
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / np.where(norms > 0, norms, 1)[:, None]
        return (
            unit_vectors @ _random_rotation(self.dimensions, self.code_bits, self.seed),
            norms,
        )

    def encode(self, vectors: np.ndarray) -> pa.Table:
        """Encode each vector as the ``cell`` of its centroid c, its packed sign ``bits`` and its correction factors.

        The inner product with a query q is approximately <c, q> + ``shift`` + ``scale`` <signs, rotated q>, with a
        standard error of at most ``spread`` |q - c|. Accuracy improves as the vector and query approach the centroid.
        """
        cells = _find_nearest_centres(vectors, self.centres)
        residuals = vectors - self.centres[cells]
        rotated, norms = self.rotate(residuals)
        cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / self.code_bits**0.5, 1
        ).clip(max=1)
        scales = norms / cosines / self.code_bits**0.5
        rotated_centroids, centroid_norms = self.rotate(self.centres)
        centroid_dots = (np.where(rotated > 0, 1, -1) * rotated_centroids[cells]).sum(
            axis=1
        ) * centroid_norms[cells]
        bits = np.packbits(rotated > 0, axis=1)
        return pa.table(
            {
                "cell": cells.astype(np.int32),
                "bits": Ragged.of_lengths(
                    bits.ravel(), np.full(len(bits), bits.shape[1])
                ).to_binary(),
                "scale": scales,
                "shift": (residuals * self.centres[cells]).sum(axis=1)
                - scales * centroid_dots,
                "spread": norms
                * np.sqrt((1 - cosines**2) / (self.code_bits - 1))
                / cosines,
            }
        )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized codes for all vectors, stored with the original vectors for exact scoring."""

    quantizer: Quantizer
    codes: DataFrame


class InnerProductEstimator:
    """Estimates inner products between queries and one block of codes."""

    def __init__(self, quantizer: Quantizer, codes: pa.Table):
        self._quantizer = quantizer
        bits = np.unpackbits(Ragged.from_binary(codes["bits"].combine_chunks()).values)
        self._signs = bits.reshape(len(codes), -1).astype(np.float32) * 2 - 1
        self._cells, self._scales, self._shifts, self._spreads = (
            codes[name].to_numpy() for name in ("cell", "scale", "shift", "spread")
        )

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimate and a standard error bound, including rounding error, for each (query, vector) pair."""
        centroids, (rotated, norms) = self._quantizer.centres, self._quantizer.rotate(
            queries
        )
        estimates = (
            rotated.astype(np.float32) @ self._signs.T * np.outer(norms, self._scales)
        )
        estimates += (queries @ centroids.T).take(self._cells, axis=1) + self._shifts
        distances = (
            np.linalg.norm(queries[:, None] - centroids, axis=2)
            + _SINGLE_ROUNDING * norms[:, None]
        )
        rounding_error = (
            _DOUBLE_ROUNDING * np.abs(centroids).sum(axis=1).max() * norms
            + np.finfo(float).tiny
        )
        return (
            estimates,
            distances.take(self._cells, axis=1) * self._spreads
            + rounding_error[:, None],
        )


def build_index(
    vectors: DataFrame,
    min_code_bits: int = 256,
    num_centroids: int = 64,
    max_samples: int = 4096,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows, fitting the centroids on at most ``max_samples`` of them.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically largest vector. Shorter vectors are zero-padded.
    Codes use one bit per dimension and at least ``min_code_bits``; more bits mean less exact scoring.
    """
    valid_df = materialize(_get_valid_vectors(vectors), "vectors")
    dimensions = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    sample = _to_matrix(
        valid_df.orderBy(xxhash64("vec_id")).limit(max_samples).toArrow()["embedding"],
        dimensions,
    )
    quantizer = Quantizer(
        fit_centres(sample, num_centroids),
        -(-max(dimensions, min_code_bits) // 8) * 8,
        seed,
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quantizer.encode(_to_matrix(batch["embedding"], dimensions))
            yield from pa.table(
                batch.columns + codes.columns, batch.column_names + codes.column_names
            ).to_batches()

    return VectorIndex(
        quantizer,
        materialize(map_batches(valid_df, encode_batches, _CODES_SCHEMA), "codes"),
    )


def fit_centres(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit at most ``num_centroids`` k-means centroids, initialized from the first rows of a shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        cells = _find_nearest_centres(sample, centroids)
        centroids = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centroids


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and exact ``score``.

    ``queries`` has the same schema and validation rules as the indexed rows. Self-matches by id are excluded,
    and ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    A neighbour is missed only if its score is underestimated by more than ``confidence`` standard errors;
    ``math.inf`` makes the search exhaustive. Each task compares about ``block_rows`` queries with as many codes.
    """
    if k < 1:
        raise ValueError("k must be positive")
    quantizer, queries = index.quantizer, materialize(
        _get_valid_vectors(queries), "queries"
    )
    query_blocks, code_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, index.codes)
    )

    def search_tile(query_block: pa.Table, codes: pa.Table) -> pa.Table:
        hits = (
            _search_block_pair(quantizer, query_block, codes, k, confidence)
            if len(query_block) and len(codes)
            else []
        )
        return pa.Table.from_batches(
            hits,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"}),
        )

    queries_df = queries.withColumn("row", _assign_block(query_blocks)).withColumn(
        "column", _explode_block_ids(code_blocks)
    )
    codes_df = index.codes.withColumn(
        "row", _explode_block_ids(query_blocks)
    ).withColumn("column", _assign_block(code_blocks))
    tiles = queries_df.groupBy("row", "column").cogroup(
        codes_df.groupBy("row", "column")
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that also appear in ``approx_df``, or 1 if ``exact_df`` is empty."""
    total = exact_df.count()
    return (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _find_nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


@lru_cache(maxsize=2)
def _random_rotation(dimensions: int, code_bits: int, seed: int) -> np.ndarray:
    """Return ``dimensions`` rows of a uniformly random orthogonal matrix; the rest would only multiply zero padding."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(code_bits, dimensions))
    )
    return (q * np.sign(r.diagonal())).T


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Truncated components would only multiply zeros."""
    vectors = Ragged.from_lists(column)
    matrix = np.zeros((len(vectors), max(dimensions, vectors.lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix[:, :dimensions]


def _search_block_pair(
    quantizer: Quantizer,
    query_block: pa.Table,
    codes: pa.Table,
    k: int,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches within one block of codes for each query in ``query_block``."""
    codes = _limit_duplicate_vectors(codes, quantizer.dimensions, k + 1)
    ids = codes["vec_id"].to_numpy()
    vectors = _to_matrix(codes["embedding"], quantizer.dimensions)
    estimator = InnerProductEstimator(quantizer, codes)
    # Prune at the (k + 1)-th best exact score in the shortlist, since it may include the query's own vector.
    threshold_rank = min(k + 1, len(ids))
    shortlist_size = min(3 * (k + 1), len(ids))
    for batch in query_block.to_batches(_QUERIES_PER_BATCH):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["embedding"], quantizer.dimensions)
        estimates, std_errors = estimator(queries)
        shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        exact = _exact_scores(
            queries,
            np.repeat(np.arange(len(queries)), shortlist_size),
            vectors,
            shortlist.ravel(),
        )
        thresholds = np.sort(exact.reshape(-1, shortlist_size))[:, -threshold_rank]
        is_candidate = estimates + confidence * std_errors >= thresholds[:, None]
        np.put_along_axis(is_candidate, shortlist, True, axis=1)
        rows, columns = np.nonzero(is_candidate)
        scores = _exact_scores(queries, rows, vectors, columns)
        is_match = (scores >= thresholds[rows]) & (query_ids[rows] != ids[columns])
        rows = rows[is_match]
        columns = columns[is_match]
        scores = scores[is_match]
        ranked = Ragged.of_lengths(
            np.lexsort((ids[columns], -scores, rows)), run_lengths(is_run_start(rows))
        )
        topk = ranked.values[ranked.positions() < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[rows[topk]],
                "vec_id": ids[columns[topk]],
                "score": scores[topk],
            }
        )


def _limit_duplicate_vectors(
    codes: pa.Table, dimensions: int, max_copies: int
) -> pa.Table:
    """Keep the ``max_copies`` smallest ids for each distinct vector.

    The other duplicates always lose the tie-break, but the error bound cannot prune them.
    """
    vectors = _to_matrix(codes["embedding"], dimensions)
    vector_bytes = Ragged.of_lengths(
        vectors.ravel(), np.full(len(vectors), dimensions)
    ).to_binary()
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((codes["vec_id"].to_numpy(), group_ids))
    return codes.take(
        order[Ragged.of_lengths(order, np.bincount(group_ids)).positions() < max_copies]
    )


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given pairs, summing in component order so identical vectors tie exactly."""
    scores = np.empty(len(rows))
    batch_size = max(1, _ELEMENTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).cumsum(axis=1)[
            :, -1
        ]
    return scores
