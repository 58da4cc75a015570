"""Tests for the schemas, keys and row invariants of the built-in queries that fit a model."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES, STUDENT_WEEK
from studytide.errors import MissingInputError
from studytide.jobs.forecasting import build_forecast_charts
from studytide.jobs.project import Project
from studytide.jobs.training import train_dropout
from studytide.jobs.updating import update_platform
from studytide.models.profiles import profile_names
from studytide.models.training import Search
from studytide.operators.degree import LAST_SNAPSHOT
from studytide.operators.features import build_feature_rows
from studytide.plans import (
    dashboards,
    dashboards_sql,
    features_sql,
    forecasts,
    forecasts_sql,
    ingest,
    modelling,
    profiles,
    risk,
)
from studytide.plans.modelling_sql import TEMPORAL_SPLIT
from studytide.sources import files
from studytide.sources.warehouse import FORECAST_TABLE
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql, to_pandas

QUICK_SEARCH = Search(trials=1, max_trees=3)
KEY_COLUMNS = list(STUDENT_WEEK)
STUDENT_WEEK_SCHEMA = "student_id bigint, week_start date"
SCORE_SCHEMA = "dropout_prob double, threshold double, risk_label string"
SEVERITY_BY_RISK_LABEL = {"high": "warning", "critical": "critical"}


def validate_and_sort_rows(df, schema: str, key_columns: list[str]):
    """Validate the schema, key uniqueness and any risk labels, and return a pandas DataFrame sorted by key."""
    assert sorted(" ".join(column) for column in df.dtypes) == sorted(
        schema.split(", ")
    )
    rows = to_pandas(df).sort_values(key_columns, ignore_index=True)
    assert len(rows) and not rows.duplicated(key_columns).any()
    if SCORE_SCHEMA in schema:
        assert rows.dropout_prob.between(0, 1).all() and rows.threshold.nunique() == 1
        assert rows.risk_label.tolist() == list(
            map(brute_force.risk_level, rows.dropout_prob, rows.threshold)
        )
    return rows


def assert_columns_match_sql(rows, sql: str, folder: str, *columns: str):
    expected = to_pandas(run_sql(sql, folder)).sort_values(KEY_COLUMNS)
    assert (
        rows[[*KEY_COLUMNS, *columns]].to_numpy().tolist()
        == expected[[*KEY_COLUMNS, *columns]].to_numpy().tolist()
    )


def test_training_returns_test_split_and_best_threshold(spark, odd_dir):
    schema = f"{STUDENT_WEEK_SCHEMA}, label_dropout int, dropout_prob double, threshold double"
    rows = validate_and_sort_rows(
        modelling.train_dropout_model(spark, odd_dir, QUICK_SEARCH), schema, KEY_COLUMNS
    )
    assert_columns_match_sql(
        rows, f"FROM ({TEMPORAL_SPLIT}) WHERE split = 'test'", odd_dir
    )
    assert set(rows.threshold) == {
        brute_force.best_threshold(rows[LABEL], rows.dropout_prob)
    }


def test_tuning_flags_best_trial(spark, odd_dir):
    schema = (
        "trial int, n_trees int, max_depth int, learning_rate double, row_share double, feature_share double, "
        "n_train bigint, n_validation bigint, validation_auc double, is_best boolean"
    )
    rows = validate_and_sort_rows(
        modelling.tune_dropout_model(spark, odd_dir, Search(3, 2)), schema, ["trial"]
    )
    assert rows.trial.tolist() == [1, 2, 3] and rows.index[rows.is_best].tolist() == [
        rows.validation_auc.idxmax()
    ]


def test_importance_ranks_every_feature(spark, odd_dir):
    schema = "feature string, n_test bigint, baseline_auc double, shuffled_auc double, importance double, rank int"
    rows = validate_and_sort_rows(
        modelling.dropout_feature_importance(spark, odd_dir, QUICK_SEARCH),
        schema,
        ["rank"],
    )
    assert (
        set(rows.feature) == set(MODEL_FEATURES)
        and rows.importance.fillna(0).is_monotonic_decreasing
    )


def test_explanations_cover_test_split_and_match_summary(spark, odd_dir):
    contribution_columns = [f"{name}_contribution" for name in sorted(MODEL_FEATURES)]
    numeric_schema = ", ".join(
        f"{name} double"
        for name in ("dropout_prob", "log_odds", "base_log_odds", *contribution_columns)
    )
    explanations_df = modelling.explain_student_risk(spark, odd_dir, QUICK_SEARCH)
    rows = validate_and_sort_rows(
        explanations_df,
        f"{STUDENT_WEEK_SCHEMA}, risk_label string, main_reason string, {numeric_schema}",
        KEY_COLUMNS,
    )
    assert_columns_match_sql(
        rows, f"FROM ({TEMPORAL_SPLIT}) WHERE split = 'test'", odd_dir
    )
    summary = to_pandas(
        modelling.risk_factor_summary(spark, odd_dir, QUICK_SEARCH)
    ).sort_values("feature")
    assert np.allclose(
        summary.mean_abs_contribution, rows[contribution_columns].abs().mean()
    )


def test_latest_week_is_scored_with_alert_severity(spark, odd_dir):
    schema = f"{STUDENT_WEEK_SCHEMA}, {SCORE_SCHEMA}, alert_severity string, model_version string"
    rows = validate_and_sort_rows(
        risk.score_latest_week(spark, odd_dir, QUICK_SEARCH), schema, ["student_id"]
    )
    assert_columns_match_sql(
        rows,
        "FROM weekly_features QUALIFY week_start = max(week_start) OVER ()",
        odd_dir,
    )
    assert rows.alert_severity.tolist() == list(
        map(SEVERITY_BY_RISK_LABEL.get, rows.risk_label)
    )


def test_latest_week_per_student_is_scored_with_feature_snapshot(spark, odd_dir):
    schema = f"{STUDENT_WEEK_SCHEMA}, {SCORE_SCHEMA}, model_version string, features_snapshot string"
    rows = validate_and_sort_rows(
        risk.score_students_with_snapshot(spark, odd_dir, QUICK_SEARCH),
        schema,
        ["student_id"],
    )
    assert_columns_match_sql(
        rows,
        "SELECT student_id, max(week_start) AS week_start FROM weekly_features GROUP BY 1",
        odd_dir,
    )
    assert all(
        tuple(json.loads(snapshot)) == MODEL_FEATURES
        for snapshot in rows.features_snapshot
    )


def test_backfill_scores_every_row(spark, odd_dir):
    schema = f"{STUDENT_WEEK_SCHEMA}, {SCORE_SCHEMA}, label_dropout int, previous_score double"
    rows = validate_and_sort_rows(
        risk.backfill_risk_scores(spark, odd_dir, QUICK_SEARCH), schema, KEY_COLUMNS
    )
    assert_columns_match_sql(rows, features_sql.LABELLED_ROWS, odd_dir, LABEL)


def test_inactive_degree_records_are_scored_and_profiled(spark, given, tmp_path):
    records_df = given["degree_records"]
    first_id, second_id = (
        row.record_no for row in records_df.orderBy("record_no").take(2)
    )
    # Simulate two inactive records: one in the second semester only, the other in both semesters.
    for semester, inactive_ids in ((1, [second_id]), (2, [first_id, second_id])):
        for name in (
            f"sem{semester}_{measure}"
            for measure in ("approved", "enrolled", "evaluations")
        ):
            records_df = records_df.withColumn(
                name,
                F.when(F.col("record_no").isin(inactive_ids), -1).otherwise(
                    F.col(name)
                ),
            )
    records_df.write.parquet(f"{tmp_path}/degree_records.parquet")
    result_df = ingest.full_run_degree_source(spark, str(tmp_path), QUICK_SEARCH)
    rows = validate_and_sort_rows(
        result_df,
        f"{STUDENT_WEEK_SCHEMA}, {SCORE_SCHEMA}, label_dropout int, cluster_name string",
        ["student_id"],
    )
    assert (
        rows[LABEL].tolist()
        == (to_pandas(records_df).sort_values("record_no").target == "Dropout").tolist()
    )
    assert set(rows.week_start) == {LAST_SNAPSHOT} and not rows.isna().any(axis=None)


def test_profiles_and_dashboard_cover_every_student(spark, odd):
    schema = "student_id bigint, k int, cluster_id int, cluster_name string"
    rows = validate_and_sort_rows(
        profiles.train_student_profiles(spark, odd.folder, k=3), schema, ["student_id"]
    )
    assert set(rows.student_id) == set(to_pandas(odd["weekly_features"]).student_id)
    assert rows.cluster_name.tolist() == [
        profile_names(3)[cluster_id] for cluster_id in rows.cluster_id
    ]
    overview = run_sql(dashboards_sql.STUDENT_OVERVIEW, odd.folder)
    assert_same_rows(
        dashboards.dashboard_dataset(spark, odd.folder).select(*overview.column_names),
        overview,
    )


def test_seasonal_error_metrics_match_backtest(spark, given_dir):
    schema = "cohort_id bigint, metric string, n_folds bigint, n_tested bigint, mae double, rmse double, mape double"
    rows = validate_and_sort_rows(
        forecasts.seasonal_forecast_errors(spark, given_dir),
        schema,
        ["cohort_id", "metric"],
    )
    backtest = to_pandas(forecasts.backtest_seasonal_forecast(spark, given_dir))
    assert np.allclose(
        rows.mae,
        (backtest.y - backtest.yhat)
        .abs()
        .groupby([backtest.cohort_id, backtest.metric])
        .mean(),
    )


@pytest.mark.parametrize("tables", ["odd", "given"])
def test_charts_combine_history_and_stored_forecast(spark, request, warehouse, tables):
    dataset = request.getfixturevalue(tables)
    series_keys = ["cohort_id", "metric"]
    chart_table = forecasts.stored_forecast_charts(spark, dataset.folder).toArrow()
    chart_df = spark.createDataFrame(chart_table)
    history = run_sql(forecasts_sql.OBSERVED_METRICS, dataset.folder)
    assert_same_rows(
        chart_df.where("kind = 'history'").select(*history.column_names), history
    )
    future_df = forecasts.forecast_cohort_engagement(spark, dataset.folder).where(
        "is_future"
    )
    forecast_columns = [*series_keys, "ds", "yhat", "yhat_lower", "yhat_upper"]
    assert_same_rows(
        chart_df.where("kind = 'forecast'").select(*forecast_columns),
        future_df.select(*forecast_columns),
    )
    latest_sql = f"FROM ({forecasts_sql.OBSERVED_METRICS}) QUALIFY ds = max(ds) OVER (PARTITION BY cohort_id, metric)"
    anchors_df = spark.createDataFrame(run_sql(latest_sql, dataset.folder)).join(
        future_df, series_keys, "left_semi"
    )
    assert_same_rows(
        chart_df.where("kind = 'anchor'").select(*history.column_names), anchors_df
    )

    history_only_df = build_forecast_charts(
        dataset, warehouse, cohort_id=1, metric="dropout_risk_p50"
    )
    assert_same_rows(
        history_only_df,
        chart_df.where(
            "kind = 'history' AND cohort_id = 1 AND metric = 'dropout_risk_p50'"
        ),
    )


def test_weekly_update_scores_upserted_rows_and_alerts_on_latest_week(spark, odd):
    feature_schema = "merge_action string, login_count_trend4 double, avg_score_delta double, label_dropout int"
    result_df = risk.weekly_platform_update(spark, odd.folder, QUICK_SEARCH)
    rows = validate_and_sort_rows(
        result_df,
        f"{STUDENT_WEEK_SCHEMA}, {feature_schema}, {SCORE_SCHEMA}, alert_severity string",
        KEY_COLUMNS,
    )
    merged_df = spark.createDataFrame(run_sql(features_sql.UPSERTED_WEEKS, odd.folder))
    changed_df = merged_df.where("merge_action <> 'kept'").select(
        *KEY_COLUMNS, "merge_action"
    )
    expected_df = build_feature_rows(merged_df, odd["students"]).join(
        changed_df, KEY_COLUMNS
    )
    assert_same_rows(
        result_df.select(result_df.columns[:6]),
        expected_df.select(result_df.columns[:6]),
    )
    latest_risk_labels = rows.risk_label.where(rows.week_start == rows.week_start.max())
    assert rows.alert_severity.tolist() == list(
        map(SEVERITY_BY_RISK_LABEL.get, latest_risk_labels)
    )


def test_weekly_update_requires_model_and_recovers_from_interruption(
    spark, odd, tmp_path, stop_once
):
    project = Project(spark, str(tmp_path))
    events_df = odd["lms_events"]
    with pytest.raises(MissingInputError):
        update_platform(project, events_df)
    assert list(tmp_path.iterdir()) == []

    tables = project.warehouse
    for name in ("cohorts", "students", "weekly_features"):
        tables.table(name).replace(odd[name])
    train_dropout(
        modelling.load_stored_features(odd), project.dropout_dir, QUICK_SEARCH
    )
    stop_once(FORECAST_TABLE)
    with pytest.raises(InterruptedError):
        update_platform(project, events_df)
    scores_df = update_platform(project, events_df)

    rows = to_pandas(scores_df)
    stored_score = F.expr("double(dropout_risk_score) AS dropout_prob")
    unchanged_df = (
        odd["weekly_features"]
        .join(scores_df, KEY_COLUMNS, "left_anti")
        .select(*KEY_COLUMNS, stored_score)
    )
    assert_same_rows(
        tables["weekly_features"].select(*KEY_COLUMNS, stored_score),
        unchanged_df.union(scores_df.select(*unchanged_df.columns)),
    )
    assert (
        tables["predictions"].count()
        == (rows.week_start == rows.week_start.max()).sum()
    )
    assert (
        tables["alerts"].count() == rows.alert_severity.count()
        and tables[FORECAST_TABLE].count() > 0
    )
    assert all(
        files.exists(spark, f"{project.reports_dir}/{name}")
        for name in ("drift", "fairness")
    )
