"""Distance kernels for k-means clustering and silhouette scoring.

``centres`` is a k x d matrix of centroids, or a stack of such matrices processed as one batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ITERATIONS = 300
_CHUNK_ROWS = 512
# Sized so that the distances stay in the CPU cache during the square root and sum.
_DISTANCES_AT_ONCE = 65_536


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def as_matrices(batches: Iterable[pa.Array], rows: int) -> Iterator[np.ndarray]:
    """Concatenate Arrow list batches into matrices of at least ``rows`` rows; the last may be smaller."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(as_matrix(batch))
        if sum(map(len, buffer)) >= rows:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a k x n matrix of squared Euclidean distances for each set of centroids."""
    return sum(
        (centres[..., axis, None] - points[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    return squared_distances(points, centres).argmin(axis=-2)


def compute_cluster_sums(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the weighted coordinate sums and total weight of each cluster."""
    terms = np.column_stack([points, np.ones(len(points))]) * weights[:, None]
    return (labels[..., None, :] == np.arange(k)[:, None]).astype(float) @ terms


def update_centroids(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Recompute each centroid as its cluster's mean. Empty clusters keep their previous centroid."""
    return np.divide(
        sums[..., :-1], sums[..., -1:], out=centres.copy(), where=sums[..., -1:] > 0
    )


def run_kmeans_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int, seed: int
) -> np.ndarray:
    """Run k-means++ ``n_init`` times on distinct, weighted points and return the unique centroid sets."""
    rng = np.random.default_rng(seed)
    centres = np.empty((n_init, k, points.shape[1]))
    sampling_weights = np.tile(weights, (n_init, 1))
    for idx in range(k):
        centres[:, idx] = points[
            (sampling_weights / rng.exponential(size=sampling_weights.shape)).argmax(
                axis=1
            )
        ]
        sampling_weights = weights * squared_distances(
            points, centres[:, : idx + 1]
        ).min(axis=1)

    active = np.arange(n_init)
    for _ in range(MAX_ITERATIONS):
        previous = centres[active]
        centres[active] = update_centroids(
            compute_cluster_sums(
                points, weights, find_nearest_centroids(points, previous), k
            ),
            previous,
        )
        active = active[(centres[active] != previous).any(axis=(1, 2))]
        if not len(active):
            break
    return np.unique([sorted(solution) for solution in centres.tolist()], axis=0)


def mean_distances(
    points: np.ndarray, labels: np.ndarray, is_query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query point's mean intra-cluster distance and mean distance to the nearest other cluster.

    Distances are measured to the non-query (reference) points. If a query point's cluster has any
    reference points, they must include that point itself. A distance is NaN if there is no reference
    point to measure against.
    """
    queries = points[is_query]
    query_labels = labels[is_query]
    intra_cluster, inter_cluster = np.full((2, len(queries)), np.nan)
    sort_order = np.argsort(labels[~is_query], kind="stable")
    cluster_ids, offsets, sizes = np.unique(
        labels[~is_query][sort_order], return_index=True, return_counts=True
    )
    references = points[~is_query][sort_order]
    # A single matrix product, left @ right, gives |query|^2 - 2 query . reference + |reference|^2.
    left = np.column_stack([queries, np.ones(len(queries)), (queries**2).sum(axis=1)])
    right = np.vstack(
        [-2 * references.T, (references**2).sum(axis=1), np.ones(len(references))]
    ).copy()
    for start in range(0, len(queries) if len(references) else 0, _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        is_member = query_labels[rows, None] == cluster_ids
        means = _distance_sums(left[rows], right, offsets) / np.where(
            sizes > is_member, sizes - is_member, np.nan
        )
        intra_cluster[rows] = np.fmin.reduce(np.where(is_member, means, np.nan), axis=1)
        inter_cluster[rows] = np.fmin.reduce(np.where(is_member, np.nan, means), axis=1)
    return intra_cluster, inter_cluster


def _distance_sums(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the square roots of ``left @ right`` over the column segments starting at ``offsets``."""
    chunk_size = max(_DISTANCES_AT_ONCE // right.shape[1], 1)
    sums = []
    buffer = np.empty((min(chunk_size, len(left)), right.shape[1]))
    for chunk in np.split(left, range(chunk_size, len(left), chunk_size)):
        squared = np.matmul(chunk, right, out=buffer[: len(chunk)])
        squared[squared < 1e-12] = 0
        sums.append(np.add.reduceat(np.sqrt(squared, out=squared), offsets, axis=1))
    return np.vstack(sums)
