"""Incremental weekly update of a running platform, using the saved model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import PLATFORM, STUDENT_WEEK
from studytide.errors import NoDataError
from studytide.jobs.features import upsert_weekly
from studytide.jobs.forecasting import run_forecasts
from studytide.jobs.monitoring import report_drift, report_fairness
from studytide.jobs.project import Project
from studytide.jobs.records import update_risk
from studytide.jobs.scoring import score_week
from studytide.operators.features import build_feature_rows
from studytide.operators.weekly import latest_week
from studytide.session import checkpoint, run_concurrently
from studytide.sources.feature_store import get_feature_store

log = logging.getLogger(__name__)


def update_platform(
    project: Project, events: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Upsert and score the weeks in ``events``, raise alerts for the latest week, and refresh forecasts and reports.

    Returns each upserted row's features, ``merge_action``, score and ``alert_severity``. ``events`` must
    contain complete weeks. Nothing is written if there is no saved model. Every step overwrites by key
    or uses a batch id, so the job is idempotent and safe to rerun after an interruption.
    """
    spark = project.spark
    tables = project.warehouse
    model = project.dropout_model(run_id)
    keys = list(STUDENT_WEEK)
    students = tables["students"]
    upserted = (
        upsert_weekly(events, students, tables)
        .filter("merge_action <> 'kept'")
        .select(*keys, "merge_action")
    )
    histories = tables["weekly_features"].join(upserted, "student_id", "left_semi")
    features = checkpoint(build_feature_rows(histories, students).join(upserted, keys))
    scores = checkpoint(model.score(features))
    latest_week_start = latest_week(features)
    if latest_week_start is None:
        log.warning(
            "No event belongs to a known student and a week; nothing was updated."
        )
        return scores.withColumn("alert_severity", F.lit(None).cast("string"))

    if (store := get_feature_store(spark, project.features_dir, PLATFORM)).exists():
        store.upsert(features)
    update_risk(tables, scores.filter(F.col("week_start") < latest_week_start))
    alerts = score_week(features, model, tables, week=latest_week_start).select(
        *keys, "alert_severity"
    )

    weekly = tables["weekly_features"]
    reports_dir = project.reports_dir
    run_concurrently(
        spark,
        lambda: _refresh_forecasts(project),
        lambda: report_drift(weekly, students, reports_dir),
        lambda: report_fairness(tables["predictions"], weekly, students, reports_dir),
    )
    return scores.join(alerts, keys, "left")


def _refresh_forecasts(project: Project) -> None:
    try:
        run_forecasts(project.warehouse, project.warehouse, project.reports_dir)
    except NoDataError as error:
        log.warning("The stored forecasts stay as they are. %s", error)
