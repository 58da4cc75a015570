"""Tests for ingest and feature job behaviour not covered by the reference SQL."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES, STUDENT_WEEK
from studytide.errors import MissingInputError, NoDataError
from studytide.jobs.features import build_features, upsert_weekly, refresh_weekly
from studytide.jobs.ingest import ingest_vle
from studytide.operators.degree import degree_snapshots, number_records
from studytide.operators.features import has_dropout_dates, with_student_attributes
from studytide.operators.splits import split_chronologically, chronological_positions
from studytide.operators.weekly import expand_to_events
from studytide.plans import features, features_sql
from studytide.plans.common_sql import WEEKLY_EVENT_MEASURES
from studytide.sources.dataset import Dataset
from studytide.sources.schemas import WEEKLY_MEASURES
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql, to_pandas


def test_feature_job_writes_nothing_for_empty_input_or_unknown_source(
    spark, empty_dir, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="Unknown source"):
        build_features(Dataset(spark, empty_dir), str(tmp_path), "other")
    with pytest.raises(NoDataError):
        build_features(Dataset(spark, empty_dir), str(tmp_path), warehouse=warehouse)
    assert list(tmp_path.iterdir()) == []


def test_feature_job_overwrites_outputs_and_returns_summary(odd, warehouse, tmp_path):
    warehouse.table("weekly_features").replace(odd["weekly_features"])
    store, summary = build_features(
        odd, str(tmp_path), weeks_back=4, warehouse=warehouse
    )
    expected = run_sql(features_sql.RECENT_WEEKS, odd.folder)
    assert store.path.endswith("weekly_features_platform")
    assert (summary.n_rows, summary.n_weeks) == (expected.num_rows, 5)
    assert_same_rows(store.read().select(*WEEKLY_MEASURES), expected)
    assert_same_rows(warehouse["weekly_features"].select(*WEEKLY_MEASURES), expected)


def test_full_refresh_is_idempotent(odd, warehouse):
    refresh_weekly(odd["lms_events"], warehouse)
    first_run_df = warehouse["weekly_features"]
    refresh_weekly(odd["lms_events"], warehouse)
    assert_same_rows(warehouse["weekly_features"], first_run_df)
    assert_same_rows(
        first_run_df.select(*WEEKLY_MEASURES),
        run_sql(WEEKLY_EVENT_MEASURES, odd.folder),
    )


def test_upsert_recovers_from_interruption_and_is_idempotent(odd, warehouse, stop_once):
    warehouse.table("weekly_features").replace(odd["weekly_features"])
    stop_once("weekly_features")
    with pytest.raises(InterruptedError):
        upsert_weekly(odd["lms_events"], odd["students"], warehouse)
    first_run_df = upsert_weekly(odd["lms_events"], odd["students"], warehouse).drop(
        "merge_action"
    )
    second_run_df = upsert_weekly(odd["lms_events"], odd["students"], warehouse)
    assert_same_rows(second_run_df.drop("merge_action"), first_run_df)
    rows = to_pandas(second_run_df)
    assert rows.id.is_unique and not rows.duplicated(list(STUDENT_WEEK)).any()
    assert set(rows.merge_action) == {"kept", "updated"}


def test_feature_job_reads_ingested_files_and_defaults_missing_columns(spark, tmp_path):
    (tmp_path / "degree_students.csv").write_text("student_id,status\n1,dropped_out\n")
    snapshots_csv = "student_id,week_start,login_count\n1,2023-01-02,2\n1,2023-01-16,4\n1,2023-01-23,6\n"
    (tmp_path / "degree_snapshots.csv").write_text(snapshots_csv)
    folder = str(tmp_path)
    run = build_features(
        Dataset(spark, folder), folder, "degree", weeks_back=1, raw_dir=folder
    )
    features_df = run.store.read().select(
        "total_time_min", "login_count_trend4", "age", "gender_enc", LABEL
    )
    assert sorted(features_df.collect()) == [
        (180.0, 4.0, 23, -1, 1),
        (270.0, 5.0, 23, -1, 1),
    ]


def test_label_uses_status_without_dropout_dates_and_preserves_existing_values(odd):
    weekly_df = odd["weekly_features"].select(*STUDENT_WEEK)
    students_df = odd["students"]
    inactive_dropout_df = students_df.withColumn(
        "dropout_date", F.when(F.col("student_id") == 70, F.current_date())
    )
    assert has_dropout_dates(weekly_df, students_df) and not has_dropout_dates(
        weekly_df, inactive_dropout_df
    )
    labelled_df = with_student_attributes(
        weekly_df, students_df.select("student_id", "status"), by_date=False
    )
    expected_df = weekly_df.join(
        students_df.where("status = 'dropped_out'"), "student_id", "left_semi"
    )
    assert_same_rows(
        labelled_df.where(f"{LABEL} = 1").select(*STUDENT_WEEK), expected_df
    )
    assert (
        with_student_attributes(weekly_df.withColumn(LABEL, F.lit(1)), students_df)
        .where(f"{LABEL} = 0")
        .isEmpty()
    )


def test_skewed_week_is_expanded_across_multiple_partitions(odd):
    skewed_df = (
        odd["weekly_features"].limit(1).withColumn("login_count", F.lit(1_000_001))
    )
    logins_df = (
        expand_to_events(skewed_df)
        .withColumn("task", F.spark_partition_id())
        .where("event_type = 'login'")
    )
    n_rows, n_distinct, max_seq, n_partitions = logins_df.selectExpr(
        "count(*)", "count(DISTINCT seq)", "max(seq)", "count(DISTINCT task)"
    ).first()
    assert n_rows == n_distinct == max_seq == 1_000_001 and n_partitions > 1


@pytest.mark.parametrize("n_rows", [0, 1, 3, 100_000])
def test_boundary_key_split_matches_positional_split_without_shuffle(
    odd, tmp_path, n_rows
):
    odd["weekly_features"].limit(n_rows).write.parquet(str(tmp_path / "weekly"))
    weekly_df = odd.spark.read.parquet(str(tmp_path / "weekly"))
    split_df, _ = split_chronologically(weekly_df)
    assert_same_rows(
        split_df.select(*STUDENT_WEEK, "split"),
        chronological_positions(weekly_df).drop("position"),
    )
    assert "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()


def test_missing_semester_columns_are_treated_as_null(odd):
    snapshots_df = degree_snapshots(
        number_records(odd["degree_records"].select("record_no"))
    )
    assert snapshots_df.drop(*STUDENT_WEEK).distinct().collect() == [
        (0, 0.0, 0, 0, 0.0, 0.0, 0, 0, 1, 0)
    ]


def test_vle_ingest_allows_missing_assessments_but_fails_without_input(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "studytide")
    with pytest.raises(MissingInputError):
        ingest_vle(Dataset(spark, str(tmp_path)), str(tmp_path / "out"))
    tables = {
        name: odd_tables.build_edge_case_tables()[name]
        for name in ("vle_activity", "vle_enrolments")
    }
    output = ingest_vle(
        Dataset(spark, odd_tables.write(tmp_path, tables)), str(tmp_path / "out")
    )
    weeks = to_pandas(output.read_weeks())
    assert weeks.login_count.sum() > 0 and weeks.quiz_attempts.isna().all()
    assert "no vle_assessments" in caplog.text
    assert f"Ingested {output.read_students().count()} students" in caplog.text


def test_snapshots_contain_latest_features_as_columns_and_json(spark, odd_dir):
    snapshots = features.latest_feature_snapshots(spark, odd_dir).toArrow()
    assert_same_rows(
        snapshots.drop_columns("features_snapshot"),
        run_sql(features_sql.LATEST_FEATURES, odd_dir),
    )
    for row in snapshots.to_pylist():
        assert json.loads(row["features_snapshot"]) == {
            name: row[name] for name in MODEL_FEATURES
        }


@pytest.mark.parametrize("tables", ["odd_dir", "given_dir"])
def test_approximate_student_counts_are_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimated = (
        to_pandas(features.active_students_approx(spark, folder))
        .set_index("week_start")
        .sort_index()
    )
    exact = (
        to_pandas(run_sql(features_sql.EXACT_ACTIVE_STUDENTS, folder))
        .set_index("week_start")
        .sort_index()
    )
    assert estimated.last_event_ts.to_dict() == exact.last_event_ts.to_dict()
    for name in ("active_students", "students_to_date"):
        assert estimated[name].tolist() == pytest.approx(
            exact[name].tolist(), rel=0.03, abs=1
        )
