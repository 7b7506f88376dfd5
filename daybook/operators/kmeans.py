"""Lloyd's k-means over sparse vectors, with guarantees that MLlib's implementation does not provide.

Initial centroids are chosen from the vectors' content, so the clusters do not depend on how the input
is partitioned. No cluster is left empty. The algorithm converges only when nearly every vector is
closest to the mean of its own cluster. Each iteration is one Spark job; only the k centroids are passed
between iterations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, xxhash64

from daybook.operators.vectors import as_matrix
from daybook.operators.workers import map_batches
from daybook.scratch import materialize

SEED_CANDIDATES_PER_CLUSTER = 8
CONVERGENCE_FRACTION = 0.01
MAX_ITERATIONS = 500
# Squared distances that differ by less than this are equal up to floating-point error.
TIE_TOLERANCE = 1e-13
MAX_DENSE_CELLS = 4_000_000


@dataclass(frozen=True)
class _IterationStats:
    """The member count and vector sum of each cluster, and the number of reassigned vectors."""

    sizes: np.ndarray
    sums: np.ndarray
    moved: int


def cluster_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Replace the arrays `axes` (ascending integers) and `values` with `cluster_id` and `distance`.

    `distance` is the Euclidean distance to the mean of the cluster's members. There are `k` clusters, or
    one per distinct vector if that is fewer. The number of distinct axes must be small enough for `k`
    dense centroids to fit in memory.
    """
    vectors = materialize(vectors)
    axes = np.sort(vectors.select(explode("axes")).distinct().toArrow()[0].to_numpy())
    if not len(axes):
        return _assign_clusters(vectors, axes, np.zeros((1, 0)), np.zeros((1, 0))).drop(
            "axes", "values"
        )

    # Invariant: when `prev_centroids` is set, `centroids` holds the means of the clusters it defines.
    prev_centroids = None
    centroids = _seeds(vectors, axes, k)
    for _ in range(MAX_ITERATIONS):
        stats = _run_iteration(
            vectors,
            axes,
            centroids,
            centroids if prev_centroids is None else prev_centroids,
        )
        if (
            prev_centroids is not None
            and stats.moved <= CONVERGENCE_FRACTION * stats.sizes.sum()
        ):
            return _assign_clusters(vectors, axes, prev_centroids, centroids).drop(
                "axes", "values"
            )
        if stats.sizes.all():
            prev_centroids = centroids
            centroids = stats.sums / stats.sizes[:, None]
        else:
            prev_centroids = None
            centroids = _reseed_empty_cluster(
                vectors, axes, centroids, int(stats.sizes.argmin())
            )
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _seeds(vectors: DataFrame, axes: np.ndarray, k: int) -> np.ndarray:
    """Greedily select initial centroids that minimise squared error over a hash-based sample of distinct vectors."""
    fingerprint = xxhash64("axes", "values").alias("fingerprint")
    distinct = vectors.select(fingerprint, "axes", "values").dropDuplicates(
        ["fingerprint"]
    )
    sample = (
        distinct.orderBy("fingerprint").limit(SEED_CANDIDATES_PER_CLUSTER * k).toArrow()
    )
    candidates = np.vstack(
        [points for _, points in _iter_dense_batches(iter(sample.to_batches()), axes)]
    )
    pairwise_distances = _squared_distances(candidates, candidates)
    min_distances = np.full(len(candidates), np.inf)
    seed_indices = []
    for _ in range(min(k, len(candidates))):
        seed_indices.append(
            np.minimum(pairwise_distances, min_distances).sum(axis=1).argmin()
        )
        min_distances = np.minimum(min_distances, pairwise_distances[seed_indices[-1]])
    return candidates[seed_indices]


def _reseed_empty_cluster(
    vectors: DataFrame, axes: np.ndarray, centroids: np.ndarray, empty_index: int
) -> np.ndarray:
    """Reseed an empty cluster at the vector farthest from its centroid, or drop it if all vectors lie on centroids."""
    farthest = (
        _assign_clusters(vectors, axes, centroids, centroids)
        .orderBy(desc("distance"), "axes", "values")
        .limit(1)
    )
    batch, points = next(
        _iter_dense_batches(iter(farthest.toArrow().to_batches()), axes)
    )
    remaining = np.delete(centroids, empty_index, axis=0)
    return (
        np.vstack([remaining, points])
        if batch["distance"][0].as_py() ** 2 > 10 * TIE_TOLERANCE
        else remaining
    )


def _run_iteration(
    vectors: DataFrame,
    axes: np.ndarray,
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> _IterationStats:
    shape = (len(centroids), len(axes) + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for _, points in _iter_dense_batches(batches, axes):
            labels = _nearest_centres(points, centroids)
            reassigned = labels != _nearest_centres(points, prev_centroids)
            membership = labels == np.arange(len(centroids))[:, None]
            totals += membership @ np.column_stack(
                [np.ones(len(points)), reassigned, points]
            )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = map_batches(
        vectors.select("axes", "values"),
        aggregate_partition,
        "cell bigint, total double",
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cells["total"].to_numpy().reshape(shape)
    return _IterationStats(
        sizes=totals[:, 0], sums=totals[:, 2:], moved=int(totals[:, 1].sum())
    )


def _assign_clusters(
    vectors: DataFrame, axes: np.ndarray, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _iter_dense_batches(batches, axes):
            labels = _nearest_centres(points, centroids)
            distance = np.linalg.norm(points - means[labels], axis=1)
            labelled = batch.append_column("cluster_id", pa.array(labels, pa.int32()))
            yield labelled.append_column("distance", pa.array(distance))

    return map_batches(
        vectors,
        label_batches,
        f"{vectors.schema.toDDL()}, cluster_id int, distance double",
    )


def _iter_dense_batches(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split the batches into chunks small enough to densify, and yield each with its dense matrix."""
    max_rows = max(1, MAX_DENSE_CELLS // max(1, len(axes)))
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            chunk = batch.slice(start, max_rows)
            yield chunk, as_matrix(chunk, axes)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by the lowest index."""
    distances = _squared_distances(points, centroids)
    return (distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE).argmax(
        axis=1
    )
