"""K-means on a ``vector`` column, fitting multiple values of k or multiple groups at once.

Candidate initialisations are fitted on a small importance sample and compared by their inertia on
the full dataset. The best is refined with Lloyd iterations over all rows until it converges. Each
iteration is a single aggregation shared by every k and every group.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.kernels import geometry
from studytide.operators.joins import Lookup
from studytide.operators.ordering import first_per_key, top_per_key
from studytide.session import checkpoint, repartition_for_compute

log = logging.getLogger(__name__)

SEED = 42
SEED_SAMPLE = 1000
N_INIT = 20
# A clustering has converged when one more iteration would reassign at most this fraction of rows.
CONVERGENCE_TOLERANCE = 0.005
MAX_PASSES = 100
_GLOBAL_GROUP = "everybody"


class Clustering(NamedTuple):
    """K-means result: the ``centres`` used for assignment and the resulting ``means``, ``sizes`` and ``inertia``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    settled: bool

    def reordered(self, order: np.ndarray) -> "Clustering":
        return self._replace(
            centres=self.centres[order],
            means=self.means[order],
            sizes=self.sizes[order],
        )


def with_nearest(rows: DataFrame, centres: Column, n_dims: int) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``distance`` to it. Ties go to the lowest id."""
    sq_distance = " + ".join(
        f"pow(vector[{axis}] - centre[{axis}], 2)" for axis in range(n_dims)
    )
    distances_df = rows.withColumn("_centres", centres).selectExpr(
        "*", f"transform(_centres, centre -> {sq_distance}) AS _all"
    )
    return _with_nearest_cluster(distances_df.drop("_centres"))


def _with_nearest_cluster(distances_df: DataFrame) -> DataFrame:
    return distances_df.selectExpr(
        "* EXCEPT (_all)",
        "CAST(array_position(_all, array_min(_all)) - 1 AS int) AS cluster_id",
        "sqrt(array_min(_all)) AS distance",
    )


def assign(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Like ``with_nearest`` for constant centroids, which are inlined because Spark has no codegen for lambdas."""
    sq_distances = (
        " + ".join(f"pow(vector[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centre))
        for centre in centres.tolist()
    )
    return _with_nearest_cluster(
        rows.selectExpr("*", f"array({', '.join(sq_distances)}) AS _all")
    )


def fit(
    vectors: DataFrame,
    k_values: Sequence[int],
    n_dims: int,
    *,
    skip_trivial: bool = False,
) -> dict[int, Clustering]:
    """Fit a clustering for each k.

    With at most k distinct vectors, each forms its own cluster; ``skip_trivial`` omits those values of k.
    """
    fit_condition = F.col("sampled") > F.col("k") if skip_trivial else F.lit(True)
    fitted = _fit_until_converged(
        vectors.withColumn(_GLOBAL_GROUP, F.lit(0)),
        [_GLOBAL_GROUP],
        k_values,
        n_dims,
        fit_condition,
    )
    return {
        row.k: Clustering(
            np.array(row.centres),
            np.array(row.means),
            np.array(row.sizes),
            row.inertia,
            row.settled,
        )
        for row in sorted(fitted.collect(), key=lambda row: row.k)
    }


def fit_per_group(
    vectors: DataFrame, keys: Sequence[str], k: int, n_dims: int
) -> DataFrame:
    """Fit each group with at least ``k`` distinct vectors and return the ``Clustering`` fields as columns."""
    return _fit_until_converged(vectors, keys, [k], n_dims, F.col("sampled") >= k)


def refine_centroids(
    vectors: DataFrame, centres: np.ndarray, max_iter: int
) -> np.ndarray:
    """Refine ``centres`` with up to ``max_iter`` Lloyd iterations. Empty clusters keep their centroid."""
    mean = F.array(*(F.avg(F.col("vector")[axis]) for axis in range(centres.shape[1])))
    for _ in range(max_iter):
        means = dict(assign(vectors, centres).groupBy("cluster_id").agg(mean).collect())
        previous, centres = centres, np.array(
            [means.get(i, centre) for i, centre in enumerate(centres)]
        )
        if np.allclose(previous, centres, rtol=0, atol=1e-13):
            break
    return centres


def _fit_until_converged(
    vectors: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    n_dims: int,
    fit_condition: Column,
) -> DataFrame:
    """Iterate the best initialisation to convergence for each group and k matching ``fit_condition``.

    An iteration that reassigns few rows confirms that the previous clustering converged, so that one is
    returned. If an iteration would empty a cluster, the previous one is returned but not marked ``settled``.
    """
    points = _deduplicate_points(vectors, keys)
    fit_key = [*keys, "k"]
    output_cols = [*fit_key, "centres", "means", "sizes", "inertia"]
    initial_fits = _lloyd_iteration(
        points, _starts(points, keys, k_values).filter(fit_condition), keys, n_dims
    )
    active_fits = checkpoint(
        first_per_key(
            initial_fits, fit_key, [F.desc(F.size("means")), "inertia", "start"]
        )
    )
    finished_fits = []
    for iteration in range(1, MAX_PASSES + 1):
        candidates = active_fits.selectExpr(
            *fit_key, "start", "means AS centres", "centres AS previous"
        )
        next_fits = _lloyd_iteration(points, candidates, keys, n_dims).select(
            *fit_key, F.struct("*").alias("next")
        )
        step = checkpoint(
            active_fits.join(next_fits, fit_key).withColumn(
                "settled", F.col("next.moved") <= CONVERGENCE_TOLERANCE
            )
        )
        should_stop = (
            F.col("settled")
            | (F.size("next.means") < F.size("means"))
            | F.lit(iteration == MAX_PASSES)
        )
        finished_fits.append(step.filter(should_stop).select(*output_cols, "settled"))
        n_active, n_unconverged = step.agg(
            F.count_if(~should_stop), F.count_if(should_stop & ~F.col("settled"))
        ).first()
        if n_unconverged:
            log.warning(
                "%d clusterings did not settle and are kept as they stood after %d passes.",
                n_unconverged,
                iteration,
            )
        if not n_active:
            break
        active_fits = step.filter(~should_stop).select("next.*")
    return reduce(DataFrame.unionByName, finished_fits)


def _deduplicate_points(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate vectors into weighted points, each with a deterministic pseudo-random number in (0, 1]."""
    random_value = (F.pmod(F.xxhash64(F.min("student_id")), 2**32) + 1) / 2**32
    points = vectors.groupBy(*keys, "vector").agg(
        F.count("*").alias("weight"), random_value.alias("chance")
    )
    return checkpoint(repartition_for_compute(points, "chance"))


def _starts(
    points: DataFrame, keys: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Return each distinct initialisation per group and k, with its ``centres`` and sample size (``sampled``).

    Sampling favours high-weight points and outliers, as they affect the centroids most (Bachem et
    al., "Scalable k-Means Clustering via Lightweight Coresets", 2018).
    """
    sensitivity = F.expr(
        "1 + aggregate(vector, 0D, (total, x) -> total + x * x) / size(vector)"
    )
    prioritised = points.withColumn("reach", sensitivity).withColumn(
        "priority", F.expr("weight * reach / chance")
    )
    sample_size, n_init = SEED_SAMPLE, N_INIT
    sample = top_per_key(prioritised, keys, [F.desc("priority")], sample_size)

    def fit_sample(group: pa.Table) -> pa.Table:
        group = group.sort_by("priority")
        weights, sensitivities, priorities = (
            group[name].to_numpy() for name in ("weight", "reach", "priority")
        )
        weights = np.maximum(
            weights, priorities[0] / sensitivities if len(group) == sample_size else 0.0
        )
        k = min(group["k"][0].as_py(), len(group))
        centroid_sets = geometry.run_kmeans_restarts(
            geometry.as_matrix(group["vector"]), weights, k, n_init, SEED
        )
        key_cols = {
            name: pa.repeat(group[name][0], len(centroid_sets)) for name in (*keys, "k")
        }
        result_cols = {
            "start": range(len(centroid_sets)),
            "centres": centroid_sets.tolist(),
            "sampled": [len(group)] * len(centroid_sets),
        }
        return pa.table(key_cols | result_cols)

    samples_by_k = sample.select(
        *keys,
        F.explode(F.lit(list(k_values))).alias("k"),
        "vector",
        "weight",
        "reach",
        "priority",
    )
    key_schema = "".join(
        f"{name} {dtype}, " for name, dtype in samples_by_k.dtypes if name in keys
    )
    schema = (
        f"{key_schema}k int, start bigint, centres array<array<double>>, sampled bigint"
    )
    return (
        repartition_for_compute(samples_by_k, *keys, "k")
        .groupBy(*keys, "k")
        .applyInArrow(fit_sample, schema)
    )


def _lloyd_iteration(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], n_dims: int
) -> DataFrame:
    """Compute cluster statistics for each candidate's ``centres`` and the fraction reassigned since ``previous``."""
    lookup = Lookup(candidates, keys)
    candidate_key = [*keys, "k", "start"]
    if list(keys) == [_GLOBAL_GROUP]:
        partial_stats = _cluster_stats_per_batch(points, lookup.rows, n_dims)
    else:
        partial_stats = _cluster_stats_per_point(lookup.join(points), n_dims)
    sums = [f"sum(total{axis})" for axis in range(n_dims)]
    inertia_sql = f"sum(squares) - ({' + '.join(f'pow({total}, 2)' for total in sums)}) / sum(weight)"
    clusters = partial_stats.groupBy(*candidate_key, "cluster_id").agg(
        F.expr(f"array({', '.join(f'{total} / sum(weight)' for total in sums)})").alias(
            "mean"
        ),
        F.sum("weight").alias("size"),
        F.expr(inertia_sql).alias("inertia"),
        F.sum("moved").alias("moved"),
    )
    sorted_clusters = F.sort_array(
        F.collect_list(F.struct("cluster_id", "mean", "size"))
    )
    candidate_stats = clusters.groupBy(*candidate_key).agg(
        sorted_clusters["mean"].alias("means"),
        sorted_clusters["size"].alias("sizes"),
        F.greatest(F.sum("inertia"), F.lit(0.0)).alias("inertia"),
        (F.sum("moved") / F.sum("size")).alias("moved"),
    )
    return candidate_stats.join(
        lookup.rows.select(*candidate_key, "centres"), candidate_key
    )


def _cluster_stats_per_point(joined_df: DataFrame, n_dims: int) -> DataFrame:
    """Compute each point's contribution to the cluster statistics of the candidate it is joined to."""
    if "previous" in joined_df.columns:
        joined_df = with_nearest(joined_df, F.col("previous"), n_dims)
        joined_df = joined_df.withColumnRenamed("cluster_id", "before").drop("distance")
    else:
        joined_df = joined_df.withColumn("before", F.lit(None))
    return with_nearest(joined_df, F.col("centres"), n_dims).selectExpr(
        "*",
        *(f"vector[{axis}] * weight AS total{axis}" for axis in range(n_dims)),
        f"({' + '.join(f'pow(vector[{axis}], 2)' for axis in range(n_dims))}) * weight AS squares",
        "IF(cluster_id = before, 0, weight) AS moved",
    )


def _cluster_stats_per_batch(
    points: DataFrame, candidates: DataFrame, n_dims: int
) -> DataFrame:
    """Pre-aggregate a single group's cluster statistics per Arrow batch. Collects at most ``N_INIT`` candidates per k."""
    candidate_rows = [row.asDict() for row in candidates.collect()]
    stat_cols = [
        *(f"total{axis}" for axis in range(n_dims)),
        "squares",
        "moved",
        "weight",
    ]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors, weights = (
                np.asfortranarray(geometry.as_matrix(batch["vector"])),
                batch["weight"].to_numpy(),
            )
            sq_norms, results = (vectors**2).sum(axis=1), []
            for candidate in candidate_rows:
                labels = geometry.find_nearest_centroids(
                    vectors, np.array(candidate["centres"])
                )
                prev_labels = (
                    geometry.find_nearest_centroids(
                        vectors, np.array(candidate["previous"])
                    )
                    if "previous" in candidate
                    else -1
                )
                sums = [
                    np.bincount(labels, term * weights)
                    for term in (*vectors.T, sq_norms, labels != prev_labels, 1)
                ]
                results += [
                    (candidate["k"], candidate["start"], cluster_id, *row)
                    for cluster_id, row in enumerate(np.transpose(sums))
                    if row[-1]
                ]
            if results:
                yield pa.record_batch(
                    list(zip(*results, strict=True)),
                    names=["k", "start", "cluster_id", *stat_cols],
                )

    schema = f"k bigint, start bigint, cluster_id bigint, {', '.join(f'{name} double' for name in stat_cols)}"
    coalesced_df = points.select("vector", "weight").coalesce(
        points.sparkSession.sparkContext.defaultParallelism
    )
    integer_casts = {
        "k": F.col("k").cast("int"),
        "weight": F.col("weight").cast("bigint"),
    }
    return coalesced_df.mapInArrow(aggregate_batches, schema).withColumns(
        {_GLOBAL_GROUP: F.lit(0), **integer_casts}
    )
