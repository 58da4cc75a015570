"""End-to-end pipeline tests run through the CLI."""

from dataclasses import replace

import pytest

from studytide.cli import COMMANDS, build_parser, main
from studytide.jobs.full_runs import PLATFORM_STAGES
from studytide.jobs.project import Project
from studytide.plans.catalogue import discover_queries
from studytide.sources.reports import read_summary
from tests.comparing import data_folder, to_pandas

QUICK_SEARCH_ARGS = ["--trials", "1", "--max-trees", "3"]


@pytest.fixture
def project(spark, tmp_path):
    return Project(spark, str(tmp_path / "project"))


def run(project, *args):
    return main(["--project", project.folder, *args])


def get_stage_values(project, field):
    return {
        row["stage"]: row[field]
        for row in read_summary(project.spark, f"{project.reports_dir}/run")["stages"]
    }


def test_platform_pipeline_runs_from_export_and_supports_stage_rerun(project, tmp_path):
    export_dir = str(tmp_path / "export")
    tables = project.warehouse
    assert (
        run(
            project, "export", "--input", data_folder("sf0.001"), "--output", export_dir
        )
        == 0
    )
    assert run(project, "run-platform", "--input", export_dir, *QUICK_SEARCH_ARGS) == 0
    counts = get_stage_values(project, "row_count")
    n_alerts = tables["alerts"].count()
    assert (
        tuple(counts) == PLATFORM_STAGES
        and counts["drift"] == 17
        and counts["forecast"] > 0
    )
    assert counts["features"] == counts["score"] == tables["weekly_features"].count()

    assert run(project, "run-platform", "--input", export_dir, "--stage", "score") == 0
    assert get_stage_values(project, "row_count") == {"score": counts["score"]}
    assert (tables["predictions"].count(), tables["alerts"].count()) == (
        counts["fairness"],
        n_alerts,
    )

    active_file = tables["weekly_features"].inputFiles()[0]
    superseded_paths = project.superseded()
    superseded_names = [
        path.rpartition("/")[2]
        for path in superseded_paths
        if "/tables/weekly_features/" in path
    ]
    assert superseded_names and not any(
        name in active_file for name in superseded_names
    )
    assert not any("/models/" in path for path in superseded_paths)


def test_failed_stage_aborts_run(project, tmp_path):
    assert run(project, "run-source", "degree", "--input", str(tmp_path)) == 1
    assert get_stage_values(replace(project, source="degree"), "outcome") == {
        "ingest": "failed"
    }


def test_query_and_sql_commands_accept_any_input_directory(
    project, odd_dir, tmp_path, capsys
):
    assert (
        run(
            project,
            "query",
            "cohort_directory",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path / "out"),
        )
        == 0
    )
    assert project.spark.read.parquet(str(tmp_path / "out")).count() == 6
    query_args = [
        "query",
        "answer_recommendation_request",
        "--input",
        odd_dir,
        "--set",
        "student_id=2",
    ]
    assert run(project, *query_args, "--output", str(tmp_path / "one")) == 0
    assert [
        row.student_id
        for row in project.spark.read.parquet(str(tmp_path / "one")).collect()
    ] == [2]
    assert (
        run(
            project,
            "sql",
            "SELECT risk_label(max(dropout_prob)) FROM predictions",
            "--input",
            odd_dir,
        )
        == 0
    )
    assert "critical" in capsys.readouterr().out


def test_scoring_without_model_fails_with_clear_error(project, odd_dir, caplog):
    assert (
        run(project, "score", "--features", f"{odd_dir}/weekly_features.parquet") == 1
    )
    assert "No dropout model" in caplog.text


def test_all_commands_and_queries_are_documented():
    assert all(name in build_parser().format_help() for name in COMMANDS)
    assert all(query.__doc__ for query in discover_queries().values())
