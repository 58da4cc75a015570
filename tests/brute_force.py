"""Brute-force reference implementations for checking the library's results on small inputs."""

import numpy as np
import pandas as pd

from studytide.plans.profiles_sql import BEHAVIOUR_VECTORS
from tests.comparing import run_sql


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return float((positive > negative).mean() + (positive == negative).mean() / 2)


def best_threshold(labels: pd.Series, scores: pd.Series) -> float:
    return min(
        (
            threshold
            for threshold in set(scores)
            if labels[scores >= threshold].mean() >= 0.5
        ),
        default=0.5,
    )


def risk_level(probability: float, threshold: float) -> str:
    upper_bounds = {
        "low": 0.4 * threshold,
        "medium": threshold,
        "high": (1 + threshold) / 2,
    }
    return next(
        (level for level, bound in upper_bounds.items() if probability < bound),
        "critical",
    )


def load_student_vectors(
    folder: str, behaviours: tuple[str, ...], suffix: str = "z"
) -> pd.DataFrame:
    vectors = (
        run_sql(BEHAVIOUR_VECTORS, folder)
        .to_pandas()
        .set_index("student_id")
        .sort_index()
    )
    return vectors[[f"{name}_{suffix}" for name in behaviours]].set_axis(
        list(behaviours), axis=1
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points), axis=2
    )


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    for _ in range(max_iter):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centroids)
            ]
        )
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def best_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    rng = np.random.default_rng(0)
    runs = (
        run_lloyd_kmeans(points, rng.choice(points, k, replace=False), 100)
        for _ in range(n_init)
    )
    return min(
        (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        for centroids in runs
    )


def inertia(vectors: pd.DataFrame, labels: pd.Series) -> float:
    return float(
        ((vectors - vectors.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )


def nearest_centroid_accuracy(vectors: pd.DataFrame, labels: pd.Series) -> float:
    centroids = vectors.groupby(labels).mean()
    return float(
        (
            centroids.index[pairwise_distances(vectors, centroids).argmin(axis=1)]
            == labels[vectors.index]
        ).mean()
    )


def silhouettes(vectors: pd.DataFrame, labels: pd.Series) -> pd.Series:
    points = vectors.to_numpy()
    clusters = labels[vectors.index].to_numpy()
    scores = []
    for point, cluster in zip(points, clusters, strict=True):
        distances, same_cluster = (
            np.linalg.norm(points - point, axis=1),
            clusters == cluster,
        )
        intra = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        inter = min(
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if same_cluster.sum() > 1 and intra + inter
            else 0
        )
    return pd.Series(scores, vectors.index)
