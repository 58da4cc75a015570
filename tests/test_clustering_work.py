"""Test that the single-group clustering fast paths match the general implementations."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.kernels import geometry
from studytide.operators import clustering
from studytide.session import create_small_df


@pytest.fixture(scope="module")
def vectors(spark):
    points = np.random.default_rng(0).integers(-4, 5, (300, 3)) / 2
    return create_small_df(
        spark, list(enumerate(points.tolist())), "student_id long, vector array<double>"
    )


def test_single_group_fast_path_matches_grouped_fit(vectors, monkeypatch):
    monkeypatch.setattr(clustering, "SEED_SAMPLE", 100)
    monkeypatch.setattr(clustering, "MAX_PASSES", 2)
    expected = clustering.fit_per_group(
        vectors.withColumn("cohort_id", F.lit(1)), ["cohort_id"], 3, 3
    ).first()
    monkeypatch.setattr(clustering, "with_nearest", Mock(side_effect=AssertionError))
    actual = clustering.fit(vectors, [3], 3)[3]
    assert (actual.sizes.tolist(), actual.settled) == (expected.sizes, expected.settled)
    assert np.allclose(actual.centres, expected.centres) and np.allclose(
        actual.means, expected.means
    )
    assert actual.inertia == pytest.approx(expected.inertia)


def test_assign_matches_with_nearest_without_lambda_in_plan(vectors, capsys):
    centroids = [[-1.0, 0.0, 0.5], [1.0, 0.0, 0.5], [0.0, -2.0, 1e-7]]
    assigned_df = clustering.assign(vectors.repartition(2), np.array(centroids))
    assert sorted(assigned_df.collect()) == sorted(
        clustering.with_nearest(vectors, F.lit(centroids), 3).collect()
    )
    assigned_df.explain(extended=True)
    assert "lambda" not in capsys.readouterr().out


@pytest.mark.parametrize("at_once", [1, 700, 10**6])
def test_mean_distances_are_independent_of_batch_size(monkeypatch, at_once):
    points = np.random.default_rng(0).normal(size=(100, 3))
    labels = np.arange(100) % 2
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    same_cluster = labels[:, None] == labels
    monkeypatch.setattr(geometry, "_DISTANCES_AT_ONCE", at_once)
    intra_cluster, inter_cluster = geometry.mean_distances(
        np.tile(points, (2, 1)), np.tile(labels, 2), np.arange(200) < 100
    )
    assert intra_cluster == pytest.approx((distances * same_cluster).sum(axis=1) / 49)
    assert inter_cluster == pytest.approx((distances * ~same_cluster).sum(axis=1) / 50)
