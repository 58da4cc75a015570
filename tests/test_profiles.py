"""Test clustering, silhouette scores and cluster-based recommendations against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from studytide.columns import CORE_MEASURES
from studytide.errors import MissingInputError, NoDataError
from studytide.jobs.serving import (
    get_recommendations,
    assign_profiles,
    publish_dashboard,
    recommend_by_profile,
)
from studytide.jobs.training import train_profiles
from studytide.models.profiles import (
    PROFILE_FEATURES,
    PROFILE_NAMES,
    ProfileModel,
    StudentVectors,
    behaviour_means,
    fit_candidate_profiles,
    engagement_profiles,
    profile_names,
)
from studytide.operators import clustering, silhouette
from studytide.plans import dashboards, profiles
from studytide.plans.common_sql import WEEKLY_EVENT_MEASURES, LATEST_PREDICTIONS
from studytide.plans.dashboards_sql import STUDENT_OVERVIEW
from studytide.plans.profiles_sql import build_recommendations_sql
from studytide.session import create_small_df
from studytide.sources.reports import read_report_table
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def small_seed_sample(monkeypatch):
    """Make the seed sample smaller than the dataset, as in production, to exercise the full-data iterations."""
    monkeypatch.setattr(clustering, "SEED_SAMPLE", 60)


def assert_valid_profiles(vectors, assignments):
    labels = assignments.cluster_id
    assert brute_force.nearest_centroid_accuracy(vectors, labels) >= 0.99
    engagement = (
        vectors[list(CORE_MEASURES)]
        .mean(axis=1)
        .groupby(assignments.cluster_name)
        .mean()
    )
    assert engagement.sort_values(ascending=False).index.tolist() == profile_names(
        labels.nunique()
    )
    assert sorted(labels.unique()) == list(range(labels.nunique()))


def assert_advice_matches_peer_groups(recommendations, peer_groups, folder):
    members = pd.DataFrame(
        {"student_id": peer_groups.index, "peers": peer_groups.to_numpy()}
    )
    expected = run_sql(
        build_recommendations_sql("SELECT * FROM members"), folder, members=members
    )
    common_cols = [
        name for name in expected.column_names if name in recommendations.column_names
    ]
    assert_same_rows(recommendations.select(common_cols), expected.select(common_cols))


@pytest.mark.parametrize("k", [0, 5])
def test_train_profiles_saves_named_clusters_with_low_inertia(
    spark, given, tmp_path, small_seed_sample, k
):
    profiles_df = train_profiles(given["weekly_features"], str(tmp_path), k)
    assignments = to_pandas(profiles_df).set_index("student_id")
    model = ProfileModel.load(spark, str(tmp_path))
    vectors = brute_force.load_student_vectors(given.folder, PROFILE_FEATURES)
    assert_valid_profiles(vectors, assignments)
    assert set(assignments.k) == {k or model.k}
    assert model.clusters.inertia == pytest.approx(
        brute_force.inertia(vectors, assignments.cluster_id)
    )
    assert model.clusters.inertia <= 1.1 * brute_force.best_inertia(
        vectors.to_numpy(), model.k
    )
    assert model.silhouette == pytest.approx(
        brute_force.silhouettes(vectors, assignments.cluster_id).mean(), abs=1e-4
    )
    assert_same_rows(
        model.assign(behaviour_means(given["weekly_features"], PROFILE_FEATURES)),
        profiles_df.drop("k"),
    )


def test_choose_profile_count_evaluates_every_k(spark, odd_dir):
    candidates = to_pandas(profiles.choose_profile_count(spark, odd_dir))
    points = brute_force.load_student_vectors(odd_dir, PROFILE_FEATURES).to_numpy()
    assert candidates.k.tolist() == [2, 3, 4, 5, 6] and set(candidates.n_students) == {
        len(points)
    }
    assert candidates.k[candidates.is_best].tolist() == [
        candidates.k[candidates.silhouette.idxmax()]
    ]
    assert all(
        row.inertia <= 1.1 * brute_force.best_inertia(points, row.k)
        for row in candidates.itertuples()
    )


def test_profile_count_is_limited_by_distinct_vectors(spark, tmp_path):
    weekly_df = spark.range(30).selectExpr(
        "id AS student_id", "id % 3 AS login_count", "0.1 AS avg_score"
    )
    assert [
        model.k for model in fit_candidate_profiles(StudentVectors.of(weekly_df))
    ] == [2]
    assert (
        engagement_profiles(weekly_df)
        .where("cluster_id <> 2 - student_id % 3")
        .isEmpty()
    )
    assert engagement_profiles(weekly_df.limit(0)).isEmpty()
    with pytest.raises(NoDataError):
        train_profiles(weekly_df.where("login_count < 2"), str(tmp_path))
    with pytest.raises(ValueError, match="None of the behaviours"):
        train_profiles(weekly_df.select("student_id"), str(tmp_path))


@pytest.mark.parametrize("tables", ["odd_dir", "given_dir"])
def test_refinement_from_fixed_centroids_matches_lloyd_kmeans(spark, request, tables):
    folder = request.getfixturevalue(tables)
    vectors = brute_force.load_student_vectors(folder, CORE_MEASURES)
    points = vectors.to_numpy()
    login_order = np.argsort(vectors.login_count.round(9).to_numpy(), kind="stable")
    initial_centroids = points[
        login_order[[(2 * j + 1) * len(points) // 8 for j in range(4)]]
    ]
    expected = brute_force.pairwise_distances(
        points, brute_force.run_lloyd_kmeans(points, initial_centroids, 20)
    )
    actual = to_pandas(
        profiles.refine_profiles_from_centres(spark, folder)
    ).sort_values("student_id")
    assert actual.cluster_id.tolist() == expected.argmin(axis=1).tolist()
    assert np.allclose(actual.distance, expected.min(axis=1))


def test_profile_summary_is_consistent(spark, odd_dir):
    summary = to_pandas(profiles.profile_summary(spark, odd_dir))
    assert len(summary) == 32 and set(summary.cluster_name) == set(PROFILE_NAMES)
    for _, feature_stats in summary.groupby("feature"):
        assert feature_stats.n_members.sum() == feature_stats.n_students.iloc[0]
        assert (feature_stats.share * feature_stats.centre).sum() == pytest.approx(
            0, abs=1e-9
        )
        assert np.allclose(feature_stats.importance, feature_stats.centre.abs().mean())


def test_risk_group_silhouettes_are_exact_for_small_groups(spark, odd_dir):
    risk_labels = (
        to_pandas(run_sql(LATEST_PREDICTIONS, odd_dir))
        .set_index("student_id")
        .risk_label.dropna()
    )
    vectors = brute_force.load_student_vectors(odd_dir, PROFILE_FEATURES)
    expected = brute_force.silhouettes(
        vectors[vectors.index.isin(risk_labels.index)], risk_labels
    ).groupby(risk_labels)
    actual = to_pandas(profiles.risk_group_silhouette(spark, odd_dir)).set_index(
        "risk_label"
    )
    assert actual.silhouette.to_dict() == pytest.approx(
        expected.mean().to_dict(), abs=1e-6
    )
    assert actual.n_students.to_dict() == expected.size().to_dict()


def test_silhouette_is_approximate_for_large_groups_and_null_for_single_group(spark):
    groups = pd.Series([0] * 2600 + [1] * 1100 + [2] * 60 + [3])
    vectors = pd.DataFrame(
        np.random.default_rng(0).standard_t(3, (len(groups), 4))
    ).add(groups, axis=0)
    rows = [
        (n, 0, int(groups[n]), vector)
        for n, vector in enumerate(vectors.to_numpy().tolist())
    ]
    members_df = create_small_df(
        spark, rows, "student_id long, grouping int, group int, vector array<double>"
    )
    single_group_df = members_df.where("group = 2").withColumn("grouping", F.lit(1))
    actual = to_pandas(
        silhouette.silhouette_by_group(members_df.unionByName(single_group_df))
    ).set_index(["grouping", "group"])
    expected = brute_force.silhouettes(vectors, groups).groupby(groups)
    assert actual.silhouette[0].to_dict() == pytest.approx(
        expected.mean().to_dict(), abs=0.01
    )
    assert actual.n_students[0].to_dict() == expected.size().to_dict()
    assert actual.silhouette[1].isna().all()


def test_silhouette_supports_many_groups(spark):
    groups = pd.Series([*range(150)] * 6 + [0] * 900)
    vectors = pd.DataFrame(np.random.default_rng(0).normal(size=(len(groups), 4))).add(
        groups, axis=0
    )
    rows = [
        (n, 0, f"label {groups[n]}", vector)
        for n, vector in enumerate(vectors.to_numpy().tolist())
    ]
    members_df = create_small_df(
        spark, rows, "student_id long, grouping int, group string, vector array<double>"
    )
    actual = dict(
        silhouette.silhouette_by_group(members_df, peers=128)
        .select("group", "silhouette")
        .collect()
    )
    expected = brute_force.silhouettes(vectors, groups).groupby(groups).mean()
    assert actual == pytest.approx(expected.add_prefix("label ").to_dict(), abs=0.01)


def test_fit_selects_best_init_on_full_data_and_logs_non_convergence(
    spark, monkeypatch, caplog
):
    corner_points = [(n, [10.0 * (n % 2), n // 2 % 2 + n / 1e4]) for n in range(400)]
    vectors_df = create_small_df(
        spark, corner_points, "student_id long, vector array<double>"
    )

    def fit_from_centroids(*centroid_sets):
        rows = [
            (0, 2, init_id, centroids, 400)
            for init_id, centroids in enumerate(centroid_sets)
        ]
        schema = "everybody int, k int, start long, centres array<array<double>>, sampled long"
        monkeypatch.setattr(
            clustering, "_starts", lambda *_: create_small_df(spark, rows, schema)
        )
        return clustering.fit(vectors_df, [2], 2)[2]

    best_fit = fit_from_centroids([[5, 0], [5, 1]], [[0, 0.5], [10, 0.5]])
    assert (
        best_fit.means[:, 0].tolist() == [0, 10]
        and best_fit.settled
        and "settle" not in caplog.text
    )
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    assert (
        not fit_from_centroids([[0, -9], [1, 10]]).settled
        and "1 clusterings did not settle" in caplog.text
    )


def test_saved_model_assigns_profiles_to_new_data_without_refitting(
    spark, odd, tmp_path
):
    actual = (
        to_pandas(profiles.assign_saved_profiles(spark, odd.folder))
        .set_index("student_id")
        .sort_index()
    )
    train_means = brute_force.load_student_vectors(odd.folder, PROFILE_FEATURES, "mean")
    feature_cols = list(PROFILE_FEATURES)
    new_weeks = to_pandas(run_sql(WEEKLY_EVENT_MEASURES, odd.folder)).groupby(
        "student_id"
    )
    assert actual.index.tolist() == sorted({*train_means.index, *new_weeks.groups})
    assert (
        actual.n_new_weeks.to_dict()
        == dict.fromkeys(train_means.index, 0) | new_weeks.size().to_dict()
    )

    def standardize(means):
        return (means - train_means.mean()) / train_means.std(ddof=0).replace(0, 1)

    centroids = (
        standardize(train_means).groupby(actual.trained_cluster_id).mean().to_numpy()
    )
    expected = brute_force.pairwise_distances(
        standardize(new_weeks[feature_cols].mean().fillna(0)).to_numpy(), centroids
    )
    assignments = actual.dropna(subset="cluster_id")
    assert assignments.cluster_id.tolist() == expected.argmin(axis=1).tolist()
    assert np.allclose(assignments.distance, expected.min(axis=1))
    assert assignments.cluster_name.tolist() == [
        profile_names(len(centroids))[int(n)] for n in assignments.cluster_id
    ]
    with pytest.raises(MissingInputError):
        assign_profiles(odd["weekly_features"], str(tmp_path / "none"))


def test_recommendation_request_is_scoped_to_cohort(spark, odd, caplog):
    response = sorted(
        profiles.answer_recommendation_request(spark, odd.folder).collect()
    )
    cohorts = to_pandas(odd["students"]).set_index("student_id").cohort_id
    assert [row.student_id for row in response] == sorted(
        cohorts.index[cohorts == cohorts.mode()[0]]
    )
    expected_df = profiles.cohort_scoped_recommendations(spark, odd.folder).where(
        f"cohort_id = {response[0].cohort_id}"
    )
    metric_cols = ("rank", "correlation", "current_value", "target_value")
    assert sorted(
        expected_df.select("student_id", "cluster_name", *metric_cols).collect()
    ) == [
        (
            row.student_id,
            row.cluster_name,
            *(recommendation[name] for name in metric_cols),
        )
        for row in response
        for recommendation in row.recommendations
    ]
    assert all(
        row.outcome == ("ok" if row.recommendations else "not_computable")
        for row in response
    )
    assert (
        get_recommendations(odd, student_id=response[0].student_id).collect()
        == response[:1]
    )

    students_df = create_small_df(
        spark, [(1, 8), (2, None)], "student_id bigint, cohort_id bigint"
    )
    small_dataset = {"students": students_df, "weekly_features": odd["weekly_features"]}
    assert get_recommendations(small_dataset, cohort_id=8).collect() == [
        (1, 8, "not_computable", None, None, [])
    ]
    assert get_recommendations(small_dataset, student_id=2).collect() == [
        (2, None, "no_cohort_data", None, None, [])
    ]
    assert (
        get_recommendations(small_dataset, student_id=3).isEmpty()
        and "There is no student 3" in caplog.text
    )


def test_recommendations_are_based_on_behaviour_clusters(spark, odd_dir):
    recommendations = profiles.student_recommendations(spark, odd_dir).toArrow()
    clusters = to_pandas(recommendations).groupby("student_id").cluster_id.first()
    assert (
        brute_force.nearest_centroid_accuracy(
            brute_force.load_student_vectors(odd_dir, CORE_MEASURES), clusters
        )
        == 1
    )
    assert_advice_matches_peer_groups(recommendations, clusters, odd_dir)


def test_clusters_and_recommendations_are_computed_per_cohort(
    spark, given, small_seed_sample
):
    recommendations = profiles.cohort_scoped_recommendations(
        spark, given.folder
    ).toArrow()
    assignments = to_pandas(recommendations).groupby("student_id").first()
    means = brute_force.load_student_vectors(given.folder, CORE_MEASURES, "mean")
    assert assignments.cohort_id.value_counts().max() > clustering.SEED_SAMPLE
    for cohort_id, vectors in means.groupby(
        to_pandas(given["students"]).set_index("student_id").cohort_id
    ):
        members = assignments[assignments.cohort_id == cohort_id]
        if len(vectors.drop_duplicates()) < 4:
            assert members.empty
        else:
            assert len(members) == len(vectors) and members.cluster_id.nunique() == 4
            assert_valid_profiles(
                ((vectors - vectors.mean()) / vectors.std(ddof=0)).fillna(0), members
            )
    assert_advice_matches_peer_groups(
        recommendations,
        assignments.cohort_id * 4 + assignments.cluster_id,
        given.folder,
    )


def test_dashboard_tables_are_published_together(spark, odd, tmp_path):
    students_df = publish_dashboard(odd, str(tmp_path))
    expected = run_sql(STUDENT_OVERVIEW, odd.folder)
    assert_same_rows(students_df.select(*expected.column_names), expected)
    clusters = to_pandas(students_df).set_index("student_id").cluster_id
    assert (
        clusters.notna().tolist()
        == clusters.index.isin(to_pandas(odd["weekly_features"]).student_id).tolist()
    )
    folder = str(tmp_path / "dashboard")
    assert_same_rows(
        read_report_table(spark, folder, "latest_predictions"),
        run_sql(LATEST_PREDICTIONS, odd.folder),
    )
    assert_same_rows(
        read_report_table(spark, folder, "open_alerts"),
        odd["alerts"].where("resolved_at IS NULL"),
    )
    assert (
        to_pandas(read_report_table(spark, folder, "weekly"))
        .engagement_score.between(0, 100)
        .all()
    )


def test_home_pages_match_profile_distribution(spark, odd):
    pages = to_pandas(dashboards.student_home_pages(spark, odd.folder)).set_index(
        "student_id"
    )
    is_active = pages.index.isin(to_pandas(odd["weekly_features"]).student_id)
    assert len(pages) == odd["students"].count() and set(
        pages.cluster_name[~is_active]
    ) == {"Engagé"}
    assert (pages.recommendations.map(len) > 0).tolist() == is_active.tolist()

    shares = to_pandas(dashboards.profile_distribution(spark, odd.folder)).set_index(
        "cluster_name"
    )
    in_first_cohort = (
        to_pandas(odd["students"]).set_index("student_id").cohort_id[pages.index] == 1
    )
    for in_scope, is_member in (
        (shares.scope == "all", is_active),
        (shares.cohort_id == 1, is_active & in_first_cohort),
    ):
        assert (
            shares.share[in_scope].to_dict()
            == pages.cluster_name[is_member].value_counts(normalize=True).to_dict()
        )
    assert set(shares.profile_key) == {"Tres_engage", "Engage", "Passif", "A_risque"}
