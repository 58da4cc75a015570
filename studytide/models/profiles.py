"""Student profiles: clusters of mean behaviour, numbered and named in descending order of engagement."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import CORE_MEASURES, MEASURES
from studytide.errors import NoDataError
from studytide.functions.numeric import exact_mean, zero_if_null
from studytide.functions.text import recode
from studytide.models.scaling import Scaling, moments_sql
from studytide.operators import clustering
from studytide.operators.clustering import Clustering
from studytide.operators.joins import Lookup
from studytide.operators.ordering import number_rows
from studytide.operators.silhouette import silhouette_by_group
from studytide.session import checkpoint, create_small_df
from studytide.sources.reports import read_report_table, read_summary, write_report

PROFILE_FEATURES = tuple(name for name in MEASURES if name != "assignments_late")
# Profile names from most to least engaged; any additional profiles are numbered.
PROFILE_NAMES = ("Très engagé", "Engagé", "Passif", "À risque")
CANDIDATE_CLUSTER_COUNTS = range(2, 7)


def profile_names(k: int) -> list[str]:
    """Return the names of ``k`` profiles, most engaged first."""
    return [
        *PROFILE_NAMES[:k],
        *(f"Cluster {rank}" for rank in range(len(PROFILE_NAMES), k)),
    ]


def behaviour_means(
    weekly_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Average each feature over a student's recorded weeks, defaulting to 0 if all values are null."""
    mean_exprs = (zero_if_null(exact_mean(name)).alias(name) for name in features)
    return weekly_df.groupBy("student_id", *keys).agg(*mean_exprs)


@dataclass(frozen=True)
class StudentVectors:
    """One row per student with their feature means and a standardised feature ``vector``."""

    rows: DataFrame
    scaling: Scaling

    @classmethod
    def of(
        cls, weekly_df: DataFrame, features: Sequence[str] = PROFILE_FEATURES
    ) -> "StudentVectors":
        """Build vectors from the ``features`` that are present in ``weekly_df``."""
        columns = weekly_df.columns
        available_features = [name for name in features if name in columns]
        if not available_features:
            raise ValueError(
                f"None of the behaviours {list(features)} is among the columns {columns}."
            )
        means_df = checkpoint(behaviour_means(weekly_df, available_features))
        scaling = Scaling.fit_complete(means_df, available_features)
        return cls(means_df.withColumn("vector", scaling.vector()), scaling)


@dataclass(frozen=True)
class ProfileModel:
    """Assigns students to profiles; ``cluster_id`` 0 is the most engaged."""

    scaling: Scaling
    clusters: Clustering
    silhouette: float | None = None

    @property
    def k(self) -> int:
        return len(self.clusters.centres)

    @property
    def names(self) -> list[str]:
        """Profile names, or numbered labels if there is no engagement feature to rank by."""
        is_ranked = any(name in self.scaling.features for name in CORE_MEASURES)
        return (
            profile_names(self.k)
            if is_ranked
            else [f"Cluster {i}" for i in range(self.k)]
        )

    def assign(self, means_df: DataFrame) -> DataFrame:
        """Assign a ``cluster_id`` and ``cluster_name`` to each row returned by ``behaviour_means``."""
        vectors_df = means_df.select(
            "student_id", self.scaling.vector().alias("vector")
        )
        assigned_df = clustering.assign(vectors_df, self.clusters.centres)
        return assigned_df.select("student_id", "cluster_id", _cluster_name(self.names))

    def place(self, means_df: DataFrame) -> DataFrame:
        """Assign unseen rows to the profile with the nearest cluster mean, and include the ``distance``."""
        assigned_df = clustering.assign(
            means_df.withColumn("vector", self.scaling.vector()), self.clusters.means
        )
        return assigned_df.select(
            "student_id", "cluster_id", _cluster_name(self.names), "distance"
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each profile's size and centroid, and each feature's importance in separating the profiles."""
        means = self.clusters.means
        sizes = self.clusters.sizes.tolist()
        importance = np.abs(means).mean(axis=0).tolist()
        rows = [
            (
                name,
                feature,
                centroid[i],
                size,
                sum(sizes),
                size / sum(sizes),
                importance[i],
            )
            for name, centroid, size in zip(
                self.names, means.tolist(), sizes, strict=True
            )
            for i, feature in enumerate(self.scaling.features)
        ]
        return create_small_df(
            spark,
            rows,
            "cluster_name string, feature string, centre double, n_members bigint, n_students bigint, "
            "share double, importance double",
        )

    def save(self, folder: str, assignments_df: DataFrame) -> None:
        """Save the model along with the cluster assignments of its training data."""
        summary = {
            "k": self.k,
            "silhouette": self.silhouette,
            "inertia": self.clusters.inertia,
            "settled": self.clusters.settled,
            "features": list(self.scaling.features),
            "names": self.names,
            "sizes": self.clusters.sizes.tolist(),
            "scaling": self.scaling.to_document(),
            "centres": self.clusters.centres.tolist(),
            "means": self.clusters.means.tolist(),
        }
        write_report(
            assignments_df.sparkSession, folder, summary, {"members": assignments_df}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ProfileModel":
        summary = read_summary(spark, folder)
        arrays = (np.array(summary[key]) for key in ("centres", "means", "sizes"))
        clusters = Clustering(*arrays, summary["inertia"], summary["settled"])
        return cls(
            Scaling.from_document(summary["scaling"]), clusters, summary["silhouette"]
        )


def load_cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``cluster_id`` and ``cluster_name`` of every student the saved model was fitted on."""
    return read_report_table(spark, folder, "members")


def _cluster_name(names: Sequence[str]) -> Column:
    return recode("cluster_id", dict(enumerate(names))).alias("cluster_name")


def _order_clusters_by_engagement(
    scaling: Scaling, clusters: Clustering
) -> ProfileModel:
    core_mask = [name in CORE_MEASURES for name in scaling.features]
    order = np.argsort(-clusters.means[:, core_mask].sum(axis=1), kind="stable")
    return ProfileModel(scaling, clusters.reordered(order))


def fit_profiles(students: StudentVectors, k: int = len(PROFILE_NAMES)) -> ProfileModel:
    """Fit ``k`` profiles, capped at the number of distinct student vectors."""
    if k < 1:
        raise ValueError("k must be positive.")
    clusters_by_k = clustering.fit(students.rows, [k], len(students.scaling.features))
    if not clusters_by_k:
        raise NoDataError("There are no students to cluster.")
    return _order_clusters_by_engagement(students.scaling, clusters_by_k[k])


def with_silhouette_scores(
    students: StudentVectors, models: Sequence[ProfileModel]
) -> list[ProfileModel]:
    """Return a copy of each model with its mean silhouette score over all students."""

    def assign_clusters(model: ProfileModel) -> DataFrame:
        assigned_df = clustering.assign(students.rows, model.clusters.centres)
        return assigned_df.selectExpr(
            "student_id", "vector", "cluster_id AS group", f"{model.k} AS grouping"
        )

    if not models:
        return []
    silhouette_df = silhouette_by_group(
        checkpoint(reduce(DataFrame.unionByName, map(assign_clusters, models)))
    )
    weighted_mean = F.expr("round(sum(silhouette * n_students) / sum(n_students), 4)")
    scores = dict(silhouette_df.groupBy("grouping").agg(weighted_mean).collect())
    return [
        ProfileModel(model.scaling, model.clusters, scores[model.k]) for model in models
    ]


def fit_candidate_profiles(
    students: StudentVectors, k_values: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
) -> list[ProfileModel]:
    """Fit a model for each k below the number of distinct student vectors, sorted by descending silhouette score."""
    clusters_by_k = clustering.fit(
        students.rows, k_values, len(students.scaling.features), skip_trivial=True
    )
    models = with_silhouette_scores(
        students,
        [
            _order_clusters_by_engagement(students.scaling, clusters)
            for clusters in clusters_by_k.values()
        ],
    )
    return sorted(models, key=lambda model: (-model.silhouette, model.k))


def engagement_profiles(weekly_df: DataFrame) -> DataFrame:
    """Assign each student to one of the four dashboard profiles, clustering on the core measures."""
    students = StudentVectors.of(weekly_df, CORE_MEASURES)
    try:
        return fit_profiles(students).assign(students.rows)
    except NoDataError:
        return create_small_df(
            weekly_df.sparkSession,
            [],
            "student_id bigint, cluster_id int, cluster_name string",
        )


def deterministic_profiles(
    weekly_df: DataFrame, k: int = len(PROFILE_NAMES), n_iterations: int = 20
) -> DataFrame:
    """Cluster deterministically, initialising centroids from students at evenly spaced ranks of mean logins."""
    students_df = StudentVectors.of(weekly_df, CORE_MEASURES).rows
    ranked_df, n_students = number_rows(
        students_df, ["login_count", "student_id"], start=0
    )
    centroids = np.zeros((k, len(CORE_MEASURES)))
    if n_students:
        ranks = [(2 * j + 1) * n_students // (2 * k) for j in range(k)]
        seeds = dict(
            ranked_df.filter(F.col("position").isin(ranks))
            .select("position", "vector")
            .collect()
        )
        centroids = clustering.refine_centroids(
            students_df, np.array([seeds[rank] for rank in ranks]), n_iterations
        )
    return clustering.assign(students_df, centroids).select(
        "student_id", "cluster_id", "distance"
    )


def profiles_by_group(
    weekly_df: DataFrame, keys: Sequence[str], k: int = len(PROFILE_NAMES)
) -> DataFrame:
    """Like ``engagement_profiles``, but scale and cluster each group of ``keys`` independently.

    Students in a group with fewer than ``k`` distinct vectors get no profile.
    """
    means_df = checkpoint(behaviour_means(weekly_df, CORE_MEASURES, keys))
    moments_df = means_df.groupBy(*keys).agg(
        *(F.expr(f"{moments_sql(name)} AS {name}_scale") for name in CORE_MEASURES)
    )
    scaled_sql = ", ".join(
        f"({name} - {name}_scale[0]) / {name}_scale[1]" for name in CORE_MEASURES
    )
    vectors_df = (
        Lookup(moments_df, keys)
        .join(means_df)
        .selectExpr("student_id", *keys, f"array({scaled_sql}) AS vector")
    )
    sorted_centroids_sql = """sort_array(zip_with(means, centres, (mean, centre) ->
        named_struct('engagement', aggregate(mean, 0D, (total, x) -> total + x), 'centre', centre)
    ), false).centre AS centres"""
    centroids_df = clustering.fit_per_group(
        vectors_df, keys, k, len(CORE_MEASURES)
    ).selectExpr(*keys, sorted_centroids_sql)
    joined_df = Lookup(centroids_df, keys).join(vectors_df)
    assigned_df = clustering.with_nearest(
        joined_df, F.col("centres"), len(CORE_MEASURES)
    )
    return assigned_df.select(
        "student_id", *keys, "cluster_id", _cluster_name(profile_names(k))
    )
