"""Tests for dropout model training, persistence, explanation and scoring, evaluated on held-out data."""

import itertools
import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES, STUDENT_WEEK
from studytide.errors import MissingInputError, NoDataError
from studytide.jobs import scoring
from studytide.jobs.training import train_dropout, tune_dropout
from studytide.models import explanation, training
from studytide.models.dropout import (
    DropoutModel,
    find_latest_model_path,
    load_training_history,
)
from studytide.models.training import Search
from studytide.operators.splits import TEST
from studytide.operators.weekly import distinct_weeks
from studytide.plans.modelling import load_stored_features
from studytide.sources.reports import read_summary
from studytide.sources.schemas import FEATURE_STORE
from studytide.sources.warehouse import create_scratch_warehouse
from studytide.streaming.base import read_parquet_stream
from studytide.streaming.risk import ScoreAndAlert
from tests import brute_force
from tests.comparing import assert_same_rows, to_pandas

KEY_COLUMNS = list(STUDENT_WEEK)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(given, model_dir):
    return train_dropout(
        load_stored_features(given),
        model_dir,
        Search(trials=2, max_trees=10),
        run_id="run-1",
    )


@pytest.fixture(scope="module")
def model(spark, trained, model_dir):
    return DropoutModel.load(spark, model_dir)


@pytest.fixture(scope="module")
def features(trained):
    return trained.data.rows.select(*FEATURE_STORE)


@pytest.fixture
def tables(spark, given):
    return create_scratch_warehouse(
        spark, given, "weekly_features", "predictions", "alerts"
    )


def test_model_has_high_holdout_auc_and_saves_correct_metrics(
    spark, trained, model_dir
):
    scored_pdf = to_pandas(trained.model.with_probability(trained.data.part(TEST)))
    summary = read_summary(spark, model_dir)
    flagged = scored_pdf.dropout_prob >= summary["threshold"]
    assert summary["metrics"]["roc_auc"] == pytest.approx(
        brute_force.roc_auc(scored_pdf[LABEL], scored_pdf.dropout_prob)
    )
    assert summary["metrics"]["roc_auc"] > 0.8
    assert summary["threshold"] == brute_force.best_threshold(
        scored_pdf[LABEL], scored_pdf.dropout_prob
    )
    assert (summary["metrics"]["tp"], summary["metrics"]["fn"]) == (
        scored_pdf[LABEL][flagged].sum(),
        scored_pdf[LABEL][~flagged].sum(),
    )
    assert summary["features"] == list(MODEL_FEATURES)
    assert summary["validation_auc"] == max(
        trial["validation_auc"] for trial in summary["trials"]
    )


def test_reloaded_model_produces_same_scores(
    spark, trained, model, model_dir, features
):
    assert_same_rows(model.score(features), trained.model.score(features))
    assert (model.version, DropoutModel.load(spark, model_dir, "run-1").version) == (
        "local",
        "run-1",
    )
    assert [run["run_id"] for run in load_training_history(spark, model_dir)] == [
        "run-1"
    ]
    with pytest.raises(MissingInputError, match="run-2"):
        DropoutModel.load(spark, model_dir, "run-2")


def test_holdout_data_does_not_leak_into_training(trained):
    original_df = trained.data.rows
    is_test = F.col("split") == TEST
    overrides = {
        LABEL: 1 - F.col(LABEL),
        "avg_score": F.lit(1e4),
        "login_count": F.lit(None),
    }
    perturbed_df = original_df.withColumns(
        {
            name: F.when(is_test, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    baseline_model, perturbed_model = (
        training.train(df.select(*FEATURE_STORE), Search(1, 2)).model
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(
        baseline_model.with_probability(original_df.where(is_test)),
        perturbed_model.with_probability(original_df.where(is_test)),
    )


def test_sampled_hyperparameters_are_distinct_and_cover_search_space():
    for max_trees in (1, 32, 800):
        samples = training.sample_hyperparameters(Search(30, max_trees))
        assert len(set(samples)) == 30 and samples == training.sample_hyperparameters(
            Search(30, max_trees)
        )
        for params in samples:
            assert (
                0 < params.n_trees <= max_trees
                and 3 <= params.max_depth <= 8
                and 0.01 <= params.learning_rate <= 0.3
            )
            assert 0.6 <= params.row_share <= 1 and 0.5 <= params.feature_share <= 1
    _, depths, learning_rates, *_ = zip(*training.sample_hyperparameters(Search()))
    assert (
        sorted(depths) == [3, 4, 5, 6, 7, 8]
        and min(learning_rates) < 0.015
        and max(learning_rates) == 0.3
    )


def test_tuning_adds_trees_to_improve_auc_and_stops_early_on_low_gain(spark, tmp_path):
    # Synthetic data where every feature contributes slightly to the risk, so a small ensemble underfits.
    random_features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(2)) for name in MODEL_FEATURES
    }
    keys = {"student_id": F.col("id"), "week_start": F.lit(date(2025, 1, 6))}
    df = spark.range(4000).withColumns(
        keys
        | random_features
        | {LABEL: (sum(random_features.values()) > 11).cast("int")}
    )

    def run_trial(labelled_df, max_trees, **early_stopping):
        return tune_dropout(
            labelled_df, str(tmp_path), Search(1, max_trees, **early_stopping)
        ).first()

    small_trial = run_trial(df, 10)
    large_trial = run_trial(df, 32)
    assert (small_trial.n_trees, large_trial.n_trees) == (
        10,
        32,
    ) and large_trial.validation_auc > small_trial.validation_auc + 0.05
    assert run_trial(df, 32, min_gain=0.1).n_trees == training.FIRST_TREES
    random_labels_df = df.withColumn(
        LABEL, F.pmod(F.xxhash64("id"), F.lit(2)).cast("int")
    )
    assert run_trial(random_labels_df, 800).n_trees == training.FIRST_TREES


def test_tuning_handles_single_class_edge_case_data(spark, odd, tmp_path):
    single_class_df = load_stored_features(odd).withColumns(
        {LABEL: F.lit(1), "avg_score": F.lit(None).cast("double")}
    )
    trials_pdf = to_pandas(
        tune_dropout(single_class_df, str(tmp_path), Search(trials=2, max_trees=1))
    )
    assert trials_pdf.validation_auc.tolist() == [
        0.5,
        0.5,
    ] and trials_pdf.is_best.tolist() == [True, False]
    assert trials_pdf.n_train[0] == single_class_df.count() * 70 // 100
    assert (
        read_summary(spark, str(tmp_path))["settings"]["max_depth"]
        == trials_pdf.max_depth[0]
    )
    with pytest.raises(NoDataError):
        training.train(single_class_df.limit(1))


def test_permutation_assigns_each_vector_to_exactly_one_other_row(features):
    vectors_df = features.select(
        *KEY_COLUMNS, F.array(F.xxhash64(*KEY_COLUMNS)).alias("vector")
    )
    permuted_df = explanation.with_permuted_vectors(vectors_df, vectors_df.count())
    assert_same_rows(
        permuted_df.selectExpr("donor[0] AS id"),
        vectors_df.selectExpr("vector[0] AS id"),
    )
    assert permuted_df.where("donor = vector").isEmpty()


def test_permutation_importance_is_auc_drop_and_zero_for_constant_feature(trained):
    test_df = trained.data.part(TEST).withColumn("entry_grade", F.lit(12.0))
    importance_pdf = to_pandas(
        explanation.permutation_importance(trained.model, test_df)
    ).set_index("feature")
    scored_pdf = to_pandas(trained.model.with_probability(test_df))
    assert importance_pdf.baseline_auc.iloc[0] == pytest.approx(
        brute_force.roc_auc(scored_pdf[LABEL], scored_pdf.dropout_prob)
    )
    assert sorted(importance_pdf.index) == sorted(MODEL_FEATURES) and importance_pdf[
        "rank"
    ].tolist() == list(range(1, 24))
    assert (
        importance_pdf.importance.is_monotonic_decreasing
        and importance_pdf.importance.iloc[0] > 0.01
    )
    assert importance_pdf.importance["entry_grade"] == 0

    single_class_pdf = to_pandas(
        explanation.permutation_importance(
            trained.model, test_df.where(F.col(LABEL) == 1)
        )
    )
    assert (
        single_class_pdf.importance.isna().all()
        and single_class_pdf.feature.is_monotonic_increasing
    )


def test_contributions_sum_to_log_odds(trained, model_dir):
    explained_df = explanation.explain(trained.data.part(TEST), model_dir)
    explained_pdf = to_pandas(explained_df)
    contributions_pdf = explained_pdf[
        [f"{name}_contribution" for name in MODEL_FEATURES]
    ].set_axis(MODEL_FEATURES, axis=1)
    logit = np.log(explained_pdf.dropout_prob / (1 - explained_pdf.dropout_prob))
    assert len(explained_pdf) == trained.data.sizes[TEST]
    assert np.allclose(
        explained_pdf.base_log_odds + contributions_pdf.sum(axis=1), logit
    ) and np.allclose(explained_pdf.log_odds, logit)
    assert (explained_pdf.main_reason == contributions_pdf.idxmax(axis=1))[
        contributions_pdf.max(axis=1) > 0
    ].all()
    summary_pdf = to_pandas(
        explanation.summarise_contributions(explained_df)
    ).set_index("feature")
    assert summary_pdf.mean_abs_contribution.to_dict() == pytest.approx(
        contributions_pdf.abs().mean().to_dict()
    )


def test_contributions_match_brute_force_shapley_values(spark, odd, tmp_path):
    varying_features = ["login_count", "avg_score", "age", "gender_enc"]
    features_df = load_stored_features(odd).withColumns(
        {name: F.lit(0.0) for name in MODEL_FEATURES if name not in varying_features}
    )
    small_model = train_dropout(
        features_df, str(tmp_path), Search(trials=1, max_trees=5)
    ).model
    nodes_df = spark.read.parquet(
        f"{find_latest_model_path(spark, str(tmp_path))}/trees/data"
    )
    nodes = {
        (node.treeID, node.id): node
        for node in nodes_df.select("treeID", "nodeData.*").collect()
    }
    weights = small_model.trees.treeWeights

    def compute_expectation(node, vector, coalition):
        if node.leftChild < 0:
            return node.prediction
        left = nodes[node.treeID, node.leftChild]
        right = nodes[node.treeID, node.rightChild]
        if node.split.featureIndex in coalition:
            goes_left = (
                vector[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
            )
            return compute_expectation(left if goes_left else right, vector, coalition)
        return (
            sum(
                compute_expectation(child, vector, coalition) * child.impurityStats[0]
                for child in (left, right)
            )
            / node.impurityStats[0]
        )

    def evaluate_coalition(vector, coalition):
        return 2 * sum(
            weight * compute_expectation(nodes[tree_id, 0], vector, coalition)
            for tree_id, weight in enumerate(weights)
        )

    vectors_df = features_df.select(
        *KEY_COLUMNS, small_model.scaling.vector().alias("vector")
    )
    for row in (
        explanation.explain(features_df, str(tmp_path))
        .join(vectors_df, KEY_COLUMNS)
        .orderBy(F.hash(*KEY_COLUMNS))
        .take(6)
    ):
        contribution_sums = np.zeros(len(MODEL_FEATURES))
        for order in itertools.permutations(
            map(MODEL_FEATURES.index, varying_features)
        ):
            contribution_sums[list(order)] += np.diff(
                [
                    evaluate_coalition(row.vector, order[:n])
                    for n in range(len(order) + 1)
                ]
            )
        assert contribution_sums.any()
        actual = [row[f"{name}_contribution"] for name in MODEL_FEATURES]
        assert actual == pytest.approx(
            contribution_sums / math.factorial(len(varying_features))
        )


def test_retrying_interrupted_scoring_writes_each_row_once(
    given, features, model, tables, stop_once
):
    dry_run_df = scoring.score_week(features, model, tables, write=False)
    assert tables["predictions"].count() == given["predictions"].count()
    stop_once("alerts")
    with pytest.raises(InterruptedError):
        scoring.score_week(features, model, tables)
    scores_df = scoring.score_week(features, model, tables)
    assert_same_rows(scores_df, dry_run_df)

    scores_pdf = to_pandas(scores_df)
    predictions_pdf = to_pandas(tables["predictions"])
    alerts_pdf = to_pandas(tables["alerts"])
    assert scores_pdf.risk_label.tolist() == [
        brute_force.risk_level(p, model.threshold) for p in scores_pdf.dropout_prob
    ]
    assert predictions_pdf.prediction_id.is_unique and len(predictions_pdf) == given[
        "predictions"
    ].count() + len(scores_pdf)
    assert (
        alerts_pdf.alert_id.is_unique
        and len(alerts_pdf)
        == given["alerts"].count() + scores_pdf.alert_severity.count()
    )
    assert (
        alerts_pdf.dropna(subset="prediction_id")
        .message.str.endswith(f"semaine {scores_pdf.week_start[0]}")
        .all()
    )
    in_week = F.col("week_start") == scores_pdf.week_start[0]
    risk = F.expr("double(dropout_risk_score) AS dropout_prob")
    after_df = tables["weekly_features"].select(*KEY_COLUMNS, risk)
    before_df = given["weekly_features"].select(*KEY_COLUMNS, risk)
    assert_same_rows(
        after_df,
        before_df.where(~in_week).unionByName(
            scores_df.select(*KEY_COLUMNS, "dropout_prob")
        ),
    )
    with pytest.raises(NoDataError):
        scoring.score_week(features, model, tables, week=date(1999, 1, 4))


def test_scores_are_independent_of_other_requested_students(
    given, features, model, warehouse, caplog
):
    week = distinct_weeks(features)[-2]
    requested_df = given["alerts"].select("student_id")
    all_scores_df = scoring.score_request(features, model, warehouse, week=week)
    subset_scores_df = scoring.score_request(
        features, model, warehouse, week=week, students=requested_df
    )
    assert_same_rows(
        subset_scores_df, all_scores_df.join(requested_df, "student_id", "left_semi")
    )
    assert scoring.score_request(
        features, model, warehouse, students=requested_df.limit(0)
    ).isEmpty()
    assert "matches no feature row" in caplog.text
    assert (
        warehouse["predictions"].count()
        == all_scores_df.count() + subset_scores_df.count()
    )


def test_score_latest_stores_unscaled_feature_snapshots(features, model, warehouse):
    scoring.score_latest(features, model, warehouse)
    latest_by_student = {
        row["student_id"]: row
        for row in features.toArrow().sort_by("week_start").to_pylist()
    }
    predictions = warehouse["predictions"].collect()
    assert len(predictions) == len(latest_by_student)
    for row in predictions:
        assert json.loads(row.features_snapshot) == {
            name: latest_by_student[row.student_id][name] for name in MODEL_FEATURES
        }


def test_backfill_updates_only_risk_scores(features, model, tables):
    before_df = tables["weekly_features"].drop("dropout_risk_score")
    scoring.backfill_risk(features, model, tables)
    after_df = tables["weekly_features"]
    assert_same_rows(after_df.drop("dropout_risk_score"), before_df)
    stored_scores_df = after_df.selectExpr(
        *KEY_COLUMNS, "double(dropout_risk_score) AS dropout_prob"
    )
    assert_same_rows(
        stored_scores_df, model.score(features).select(*KEY_COLUMNS, "dropout_prob")
    )


def test_streaming_scores_match_batch_scores_after_restart(
    spark, features, model, model_dir, warehouse, tmp_path, stop_once
):
    features.repartition(2).write.parquet(str(tmp_path / "in"))
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "in"), FEATURE_STORE, max_files=1
    )
    job = ScoreAndAlert(warehouse, str(tmp_path / "job"), model_dir)
    stop_once("alerts")
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    job.catch_up(stream_df)

    predictions_df = warehouse["predictions"]
    scores_df = predictions_df.selectExpr(
        "student_id", "scored_week AS week_start", "double(dropout_prob)", "risk_label"
    )
    assert_same_rows(scores_df, model.score(features).select(*scores_df.columns))
    at_risk_df = predictions_df.where("risk_label IN ('high', 'critical')").select(
        "prediction_id"
    )
    assert_same_rows(warehouse["alerts"].select("prediction_id"), at_risk_df.distinct())
