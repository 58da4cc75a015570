"""Whole runs, from raw data to reports. Stages hand over through the files in one project folder."""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import LABEL, PLATFORM
from studytide.jobs import forecasting, monitoring, scoring, training
from studytide.jobs.features import EXTERNAL_SOURCES, build_features
from studytide.jobs.loading import load_export
from studytide.jobs.project import Project
from studytide.jobs.records import with_predicted_at
from studytide.models.dropout import DropoutModel
from studytide.models.profiles import ProfileModel
from studytide.models.training import Search
from studytide.operators.degree import LAST_SNAPSHOT
from studytide.operators.features import densify_week
from studytide.operators.splits import TEST
from studytide.operators.weekly import latest_week
from studytide.session import create_small_df
from studytide.sources.dataset import Dataset
from studytide.sources.feature_store import (
    find_feature_store,
    read_features,
    parse_source_name,
)
from studytide.sources.reports import write_report

log = logging.getLogger(__name__)

PLATFORM_STAGES = (
    "load",
    "features",
    "train",
    "score",
    "forecast",
    "drift",
    "fairness",
)
MONITORING_STAGES = ("drift", "fairness")


class StageResult(NamedTuple):
    """How a stage ended, "done" or "failed", with the rows found in its output."""

    stage_no: int
    stage: str
    outcome: str
    row_count: int | None
    seconds: float


def stage_results_to_df(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """The stages of a run as a table."""
    return create_small_df(
        spark,
        results,
        "stage_no int, stage string, outcome string, row_count long, seconds double",
    )


def run_platform(
    project: Project,
    export_dir: str,
    *,
    only: str | None = None,
    search: Search = Search(),
) -> list[StageResult]:
    """From the platform's CSV export to forecasts and reports; ``only`` names a single stage to run."""
    if only not in (None, *PLATFORM_STAGES):
        raise ValueError(
            f"Unknown stage {only!r}; choose from {', '.join(PLATFORM_STAGES)}."
        )
    project = replace(project, source=PLATFORM)
    tables = project.warehouse
    reports = project.reports_dir

    def load() -> int:
        return sum(
            account.rows_loaded
            for account in load_export(export_dir, tables, truncate=True)
        )

    def features() -> int:
        return build_features(
            tables, project.features_dir, warehouse=tables
        ).summary.n_rows

    def train() -> int:
        return training.train_dropout(
            project.features(), project.dropout_dir, search
        ).data.sizes[TEST]

    def score() -> int:
        rows = project.features()
        model = project.dropout_model()
        scoring.score_week(rows, model, tables)
        scoring.backfill_risk(rows, model, tables)
        return tables["weekly_features"].agg(F.count("dropout_risk_score")).first()[0]

    def forecast() -> int:
        forecasting.run_forecasts(tables, tables, reports)
        return (
            forecasting.read_forecasts(tables, metric="avg_logins")
            .select("cohort_id")
            .distinct()
            .count()
        )

    def drift() -> int:
        return _get_summary_metric(
            monitoring.report_drift(project.features(), tables["students"], reports),
            "n_features",
        )

    def fairness() -> int:
        inputs = tables["predictions"], tables["weekly_features"], tables["students"]
        return _get_summary_metric(
            monitoring.report_fairness(*inputs, reports), "n_predictions"
        )

    stages = dict(
        zip(
            PLATFORM_STAGES,
            (load, features, train, score, forecast, drift, fairness),
            strict=True,
        )
    )
    return _run_stages(
        project, stages, skipped=[name for name in stages if only not in (None, name)]
    )


def run_source(
    project: Project,
    input_dir: str,
    source: str = "degree",
    *,
    search: Search = Search(),
    skip_monitoring: bool = False,
) -> list[StageResult]:
    """From an outside source to both models, scores and reports. A failed report does not stop the run.

    The source's people are not the platform's, so their scores and profiles are published as the
    reports ``scores`` and ``profiles`` and stay out of the platform's tables. Everybody gets a profile.
    The degree register is scored whole at its second semester, other sources at their latest week.
    """
    if source not in EXTERNAL_SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; choose from {', '.join(EXTERNAL_SOURCES)}."
        )
    project = replace(project, source=source)
    inputs = Dataset(project.spark, input_dir)
    reports = project.reports_dir
    locate, ingest_source = EXTERNAL_SOURCES[source]
    students = locate(project.spark, project.raw_dir).read_students

    def store() -> str:
        return find_feature_store(project.spark, project.features_dir, source)

    def rows() -> DataFrame:
        return read_features(project.spark, store())

    def ingest() -> int:
        return ingest_source(inputs, project.raw_dir).read_students().count()

    def features() -> int:
        return build_features(
            inputs, project.features_dir, source, raw_dir=project.raw_dir
        ).summary.n_rows

    def train() -> int:
        return training.train_dropout(
            rows(), project.dropout_dir, search, source=parse_source_name(store())
        ).data.sizes[TEST]

    def profiles() -> int:
        trained = training.train_profiles(rows(), project.profiles_dir).drop("k")
        model = ProfileModel.load(project.spark, project.profiles_dir)
        unseen = (
            students().select("student_id").join(trained, "student_id", "left_anti")
        )
        idle = model.place(
            unseen.withColumns(dict.fromkeys(model.scaling.features, F.lit(0)))
        )
        return project.publish("profiles", trained.unionByName(idle.drop("distance")))

    def score() -> int:
        stored = rows()
        if source == "degree":
            week = densify_week(stored, students(), LAST_SNAPSHOT)
        else:
            week = stored.filter(F.col("week_start") == latest_week(stored))
        scores = DropoutModel.load(project.spark, project.dropout_dir).score(week)
        return project.publish(
            "scores", with_predicted_at(scores.select(*scoring.SCORE_COLUMNS, LABEL))
        )

    def drift() -> int:
        return _get_summary_metric(
            monitoring.report_drift(rows(), students(), reports), "n_features"
        )

    def fairness() -> int:
        scores = project.published("scores")
        return _get_summary_metric(
            monitoring.report_fairness(scores, scores, students(), reports),
            "n_predictions",
        )

    stages = {
        stage.__name__: stage
        for stage in (ingest, features, train, profiles, score, drift, fairness)
    }
    return _run_stages(
        project,
        stages,
        MONITORING_STAGES if skip_monitoring else (),
        optional=MONITORING_STAGES,
    )


def _get_summary_metric(findings: monitoring.Findings, name: str) -> int:
    return findings.summary[name] if findings.summary else 0


def _run_stages(
    project: Project,
    stages: Mapping[str, Callable[[], int]],
    skipped: Collection[str] = (),
    optional: Collection[str] = (),
) -> list[StageResult]:
    """Run the stages in order. Their outcomes are logged and saved, also when one stops the run."""
    results = []
    try:
        for number, (name, stage) in enumerate(stages.items(), 1):
            if name in skipped:
                continue
            started, outcome, rows = time.perf_counter(), "failed", None
            try:
                rows, outcome = stage(), "done"
            except Exception:
                if name not in optional:
                    raise
                log.exception("Stage %s failed; the run goes on.", name)
            finally:
                results.append(
                    StageResult(
                        number, name, outcome, rows, time.perf_counter() - started
                    )
                )
                log.info("Stage %d, %s: %s, %s rows, %.1f s.", *results[-1])
    finally:
        write_report(
            project.spark,
            f"{project.reports_dir}/run",
            {"stages": [done._asdict() for done in results]},
        )
    return results
