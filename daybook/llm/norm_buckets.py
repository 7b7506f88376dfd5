"""Exact top-k maximum inner product search between a block of queries and a block of vectors.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
Vectors are bucketed by norm and scanned in descending order. Dividing a query's k-th best score by its norm
and the bucket's largest norm gives the minimum cosine similarity needed to improve on it. Above one, the
bucket is skipped. Near one, bounds on a few coordinates prune its vectors; otherwise only norm pruning applies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

BUCKET_ROWS = (32, 512)
BUCKET_LENGTH_RATIO = 0.9
FOCUS_COORDINATES = 4
# Below this cosine, the coordinate bounds are too loose to be worth checking.
COORDINATE_PRUNING_COSINE = 0.7
# Widen the pruning bounds by a margin well above floating-point rounding error.
PRUNING_TOLERANCE = 1e-6
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Self:
        return cls(ids, values, np.linalg.norm(values.astype(float), axis=1))

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def find_top_inner_products(
    queries: Vectors, min_scores: np.ndarray, vectors: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query ids, vector ids and scores of each query's top `k` matches.

    Self-matches and scores below the query's entry in `min_scores` are excluded.
    """
    scores = np.repeat(min_scores[:, None], k, axis=1)
    ids = np.full(scores.shape, HIGHEST)
    is_empty = np.ones(scores.shape, bool)
    for bucket in buckets(vectors):
        is_candidate = compute_candidate_mask(
            queries, scores[:, -1].astype(float), bucket
        ) & (queries.ids[:, None] != bucket.ids)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        products = _compute_exact_products(queries[rows], bucket[columns])
        kth_score = scores[rows, -1:]
        kth_id = ids[rows, -1:]
        is_better = (products > kth_score) | (products == kth_score) & (
            bucket.ids[columns] <= kth_id
        )
        row, column = np.nonzero(is_better & is_candidate[rows][:, columns])

        updated_rows = np.unique(rows[row])
        query_rows = np.concatenate([np.repeat(updated_rows, k), rows[row]])
        candidates = (
            np.concatenate([scores[updated_rows].ravel(), products[row, column]]),
            np.concatenate([ids[updated_rows].ravel(), bucket.ids[columns[column]]]),
            np.concatenate([is_empty[updated_rows].ravel(), np.zeros(len(row), bool)]),
        )
        order = np.lexsort((candidates[2], candidates[1], ~candidates[0], query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        scores[updated_rows], ids[updated_rows], is_empty[updated_rows] = (
            values[top_k] for values in candidates
        )
    return queries.ids[np.nonzero(~is_empty)[0]], ids[~is_empty], scores[~is_empty]


def buckets(vectors: Vectors) -> Iterator[Vectors]:
    vectors = vectors[np.lexsort((vectors.ids, -vectors.lengths))]
    start = 0
    while start < len(vectors.ids):
        num_similar = np.count_nonzero(
            vectors.lengths[start:] >= BUCKET_LENGTH_RATIO * vectors.lengths[start]
        )
        end = start + int(np.clip(num_similar, *BUCKET_ROWS))
        yield vectors[start:end]
        start = end


def compute_candidate_mask(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a query-by-vector mask of the pairs whose inner product could reach the query's threshold."""
    is_candidate = np.zeros((len(queries.ids), len(bucket.ids)), bool)
    max_scores = queries.lengths * bucket.lengths[0] * (1 + PRUNING_TOLERANCE)
    min_cosines = thresholds / np.maximum(max_scores, 1)
    check_norms = thresholds <= max_scores
    check_coords = check_norms & (min_cosines >= COORDINATE_PRUNING_COSINE)

    upper_bounds = np.outer(
        queries.lengths[check_norms] * (1 + PRUNING_TOLERANCE), bucket.lengths
    )
    is_candidate[check_norms] = upper_bounds >= thresholds[check_norms, None]
    if check_coords.any():
        is_candidate[check_coords] &= _within_cone(
            queries[check_coords], min_cosines[check_coords], bucket
        )
    return is_candidate


def _within_cone(
    queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of the pairs that pass the angle bounds on each query's largest coordinates.

    If two vectors are within a given angle of each other, their angles to any axis differ by at most that angle.
    """
    directions = queries.directions()
    query_angles, bucket_angles = (
        np.arccos(np.clip(side, -1, 1)) for side in (directions, bucket.directions().T)
    )
    max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None] + PRUNING_TOLERANCE
    in_bounds = np.ones((len(query_angles), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES].T:
        in_bounds &= (
            np.abs(
                bucket_angles[axes]
                - np.take_along_axis(query_angles, axes[:, None], axis=1)
            )
            <= max_angles
        )
    return in_bounds


def _compute_exact_products(queries: Vectors, vectors: Vectors) -> np.ndarray:
    """Compute exact inner products, using doubles only when the norms guarantee every partial sum is below 2^53."""
    if queries.lengths.max(initial=0) * vectors.lengths.max(initial=0) < 2**52:
        return (queries.values.astype(float) @ vectors.values.T.astype(float)).astype(
            np.int64
        )
    return (
        (queries.values.astype(object) @ vectors.values.T.astype(object))
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )
