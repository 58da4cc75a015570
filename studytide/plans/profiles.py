"""Plans for student behaviour profiles and study recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.functions.numeric import round_double
from studytide.jobs.serving import (
    get_recommendations,
    assign_profiles,
    recommend_by_profile,
    recommend_within_cohorts,
)
from studytide.jobs.training import train_profiles
from studytide.models.profiles import (
    StudentVectors,
    fit_candidate_profiles,
    fit_profiles,
    deterministic_profiles,
)
from studytide.operators import recommendations
from studytide.operators.cohorts import with_cohort
from studytide.operators.predictions import latest_predictions
from studytide.operators.silhouette import silhouette_by_group
from studytide.operators.weekly import weekly_measures
from studytide.session import checkpoint, create_scratch_folder, create_small_df
from studytide.sources.dataset import Dataset

_RECOMMENDATION_COLUMNS = ("behaviour", "correlation", "current_value", "target_value")


def _load_student_vectors(spark: SparkSession, data_dir: str) -> StudentVectors:
    return StudentVectors.of(Dataset(spark, data_dir)["weekly_features"])


def _load_cohort_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return with_cohort(dataset["weekly_features"], dataset["students"])


def _build_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_by_profile(
        Dataset(spark, data_dir).with_all_columns("weekly_features")
    )


def student_behaviour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering features: each student's eight behaviour means, raw and standardised."""
    vectors = _load_student_vectors(spark, data_dir)
    mean_columns = (
        F.col(name).alias(f"{name}_mean") for name in vectors.scaling.features
    )
    return vectors.rows.select(
        "student_id", *mean_columns, *vectors.scaling.columns("_z")
    )


def choose_profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for two to six clusters and flag the best ``k``."""
    models = fit_candidate_profiles(_load_student_vectors(spark, data_dir))
    rows = [
        (
            model.k,
            int(model.clusters.sizes.sum()),
            model.clusters.inertia,
            model.silhouette,
            model is models[0],
        )
        for model in models
    ]
    schema = (
        "k int, n_students bigint, inertia double, silhouette double, is_best boolean"
    )
    return create_small_df(spark, sorted(rows), schema)


def train_student_profiles(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Fit and save a model and return each student's named profile; ``k=0`` selects the best cluster count."""
    return train_profiles(
        Dataset(spark, data_dir)["weekly_features"], create_scratch_folder(spark), k
    )


def assign_saved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save profiles on stored weekly features, then assign event log students, including unseen ones."""
    dataset = Dataset(spark, data_dir)
    model_dir = create_scratch_folder(spark)
    train_profiles(dataset["weekly_features"], model_dir)
    return assign_profiles(weekly_measures(dataset["lms_events"]), model_dir)


def refine_profiles_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters with fixed students as the initial centroids, so assignments are deterministic."""
    return deterministic_profiles(Dataset(spark, data_dir)["weekly_features"])


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, sizes and centroids of four profiles, and the behaviours that best separate them."""
    return fit_profiles(_load_student_vectors(spark, data_dir)).describe(spark)


def risk_group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of student behaviour vectors, grouped by latest risk label."""
    latest = latest_predictions(Dataset(spark, data_dir)["predictions"])
    risk_groups = latest.selectExpr(
        "student_id", "0 AS grouping", "risk_label AS group"
    ).dropna()
    labelled_vectors = (
        _load_student_vectors(spark, data_dir)
        .rows.select("student_id", "vector")
        .join(risk_groups, "student_id")
    )
    return silhouette_by_group(checkpoint(labelled_vectors)).selectExpr(
        "group AS risk_label", "n_students", "silhouette"
    )


def behaviour_lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each behaviour with the score gain in the student's next recorded week, per cohort."""
    score_gains = recommendations.with_gains(_load_cohort_weeks(spark, data_dir))
    correlations = recommendations.lead_correlations(score_gains, ["cohort_id"])
    return correlations.dropna(subset=["correlation"]).withColumn(
        "correlation", round_double("correlation", 4)
    )


def behaviour_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's targets for seven behaviours as exact percentiles of its weekly values."""
    return recommendations.peer_targets(
        _load_cohort_weeks(spark, data_dir), ["cohort_id"]
    )


def platform_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate behaviour targets over the full platform history, with at most 0.1% rank error."""
    return recommendations.estimated_targets(
        Dataset(spark, data_dir)["weekly_features"]
    )


def cohort_peer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three recommendations per student, using their cohort as the peer group."""
    recommendations_df = recommendations.recommend(
        _load_cohort_weeks(spark, data_dir), ["cohort_id"]
    )
    return recommendations_df.select(
        "student_id",
        "rank",
        "cohort_id",
        *_RECOMMENDATION_COLUMNS,
        "expected_improvement",
    )


def student_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three recommendations per student, using their behaviour cluster as the peer group."""
    recommendations_df = _build_profile_recommendations(spark, data_dir)
    return recommendations_df.select(
        "student_id", "rank", "cluster_id", *_RECOMMENDATION_COLUMNS, "improvement_pct"
    )


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one portal record per student with their profile and ranked recommendation messages."""
    return recommendations.as_cards(_build_profile_recommendations(spark, data_dir))


def cohort_scoped_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three recommendations per student, using their within-cohort cluster as the peer group."""
    dataset = Dataset(spark, data_dir)
    recommendations_df = recommend_within_cohorts(
        dataset["weekly_features"], dataset["students"]
    )
    return recommendations_df.select(
        "student_id",
        "rank",
        "cohort_id",
        "cluster_id",
        "cluster_name",
        *_RECOMMENDATION_COLUMNS,
    )


def answer_recommendation_request(
    spark: SparkSession,
    data_dir: str,
    cohort_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return recommendation messages for a cohort or student, or the reason none are available.

    Defaults to the largest cohort when neither ID is given.
    """
    dataset = Dataset(spark, data_dir)
    if cohort_id is None and student_id is None:
        cohort_sizes = dataset["students"].groupBy("cohort_id").count().dropna()
        cohort_id, *_ = cohort_sizes.orderBy(F.desc("count"), "cohort_id").first() or [
            0
        ]
    return get_recommendations(dataset, cohort_id=cohort_id, student_id=student_id)
