"""Batched top-k inner product search over one shard of a pivot-distance index."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from assayer.llm.words import change_mask

ANNULUS_ROWS = 256

Numbers = np.ndarray | Column

_NO_SCORE = -np.iinfo(np.int64).max
_LARGEST_SCORE = 9.2e18
# An integer inner product is exact in float64 if the product of the squared norms is below this.
_EXACT_IN_DOUBLES = 2.0**104


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack integer vectors as rows, zero-padded to a common length of at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute point-to-pivot Euclidean distances, using differences to avoid cancellation error."""
    width = max(points.shape[1], pivots.shape[1])
    points, pivots = (
        np.pad(matrix.astype(np.float64), ((0, 0), (0, width - matrix.shape[1])))
        for matrix in (points, pivots)
    )
    return np.column_stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])


def score_bound(
    query_sq_norm: Numbers, top: Numbers, gap: Numbers, distance_scale: Numbers
) -> Numbers:
    """Return an upper bound on the inner product of two vectors at least ``gap`` apart.

    ``query_sq_norm`` and ``top`` are their squared norms. ``distance_scale`` is the magnitude of
    the distances used to compute ``gap``, and scales the margin for rounding error.
    """
    return (query_sq_norm + top - gap * gap) / 2 + 1e-9 * (
        query_sq_norm + top + distance_scale * distance_scale
    )


def search_shard(
    queries: pa.Table, shard: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in a shard that score at least its ``floor``.

    Each query scans the annuli by descending upper bound, in batches that double in size, and stops
    when the next bound is below its k-th score. Queries that scan the same annulus in a batch
    share one matrix multiplication.
    """
    shard = shard.sort_by([("pivot", "ascending"), ("radius", "ascending")])
    ids, pivot_ids, radii, sq_norms = (
        shard[name].to_numpy() for name in ("vec_id", "pivot", "radius", "square")
    )
    query_ids = queries["query_id"].to_numpy()
    query_sq_norms = queries["square"].to_numpy()
    query_vectors = as_matrix(
        queries["vector"], pc.max(pc.list_value_length(shard["vector"])).as_py() or 1
    )
    vectors = as_matrix(shard["vector"], query_vectors.shape[1])
    is_float_exact = query_sq_norms.max() * sq_norms.max() < _EXACT_IN_DOUBLES

    starts = np.flatnonzero(
        change_mask(pivot_ids) | change_mask(np.arange(len(ids)) // ANNULUS_ROWS)
    )
    stops = np.append(starts[1:], len(ids))
    unique_pivots, pivot_indices = np.unique(pivot_ids[starts], return_inverse=True)
    pivot_dists = distances(query_vectors, pivots[unique_pivots])[:, pivot_indices]
    inner_radii = radii[starts]
    outer_radii = radii[stops - 1]
    gap = np.maximum(
        np.maximum(inner_radii - pivot_dists, pivot_dists - outer_radii), 0
    )
    bounds = score_bound(
        query_sq_norms[:, None],
        np.maximum.reduceat(sq_norms, starts),
        gap,
        pivot_dists + outer_radii,
    )
    order = np.argsort(-bounds, axis=1)

    top_k = _TopKAccumulator(queries["floor"].fill_null(_NO_SCORE + 1).to_numpy(), k)
    for batch_index in range(len(starts).bit_length()):
        batch_annuli = order[:, (1 << batch_index) - 1 : (2 << batch_index) - 1]
        rows, columns = np.nonzero(
            np.take_along_axis(bounds, batch_annuli, 1) >= top_k.floors()[:, None]
        )
        if not len(rows):
            break
        candidate_annuli = batch_annuli[rows, columns]
        for annulus in np.unique(candidate_annuli):
            query_indices = rows[candidate_annuli == annulus]
            annulus_slice = slice(starts[annulus], stops[annulus])
            scores = _inner_products(
                query_vectors[query_indices], vectors[annulus_slice], is_float_exact
            )
            scores[query_ids[query_indices, None] == ids[annulus_slice]] = _NO_SCORE
            top_k.offer(query_indices, ids[annulus_slice], scores)

    rows, columns = np.nonzero(top_k.scores > _NO_SCORE)
    result_arrays = [
        query_ids[rows],
        top_k.ids[rows, columns],
        top_k.scores[rows, columns],
    ]
    return pa.table(result_arrays, ["query_id", "vec_id", "score"])


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, is_float_exact: bool
) -> np.ndarray:
    """Compute inner products in float64 for speed, and again in int64 unless known to be exact."""
    approx = queries.astype(np.float64) @ vectors.astype(np.float64).T
    scores = np.clip(approx, -_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)
    return (
        scores
        if is_float_exact
        else np.where(np.abs(approx) < _LARGEST_SCORE, queries @ vectors.T, scores)
    )


class _TopKAccumulator:
    """Running top ``k`` scores and vector IDs for each query, in rank order."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self._floors = min_scores
        self.scores = np.full((len(min_scores), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def floors(self) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's top ``k``."""
        return np.maximum(self._floors, self.scores[:, -1])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate IDs and scores into the top ``k`` of the given queries."""
        rows, columns = np.nonzero(scores >= self.floors()[query_indices, None])
        updated_queries = query_indices[rows[change_mask(rows)]]
        k = self.scores.shape[1]
        group_keys = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, group_keys))
        top_indices = order[
            np.flatnonzero(change_mask(group_keys[order]))[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
