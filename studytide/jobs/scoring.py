"""Score feature rows with a loaded dropout model.

Batch ids are derived from the model and a content hash of the input rows. Reruns are idempotent:
a batch that already exists in the table is not appended again.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import MODEL_FEATURES, PLATFORM, RISK_LEVELS, STUDENT_WEEK
from studytide.errors import NoDataError
from studytide.functions.risk import alert_severity
from studytide.jobs.records import (
    append_predictions,
    create_alerts,
    with_predicted_at,
    update_risk,
)
from studytide.models.dropout import DropoutModel
from studytide.operators.features import get_latest_rows, with_snapshot
from studytide.operators.predictions import risk_counts
from studytide.operators.weekly import latest_week
from studytide.session import checkpoint, run_concurrently
from studytide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORE_COLUMNS = (
    *STUDENT_WEEK,
    "dropout_prob",
    "threshold",
    "risk_label",
    "model_version",
)


def score_week(
    features: DataFrame,
    model: DropoutModel,
    warehouse: Warehouse,
    *,
    week: date | None = None,
    write: bool = True,
    run_time: datetime | None = None,
) -> DataFrame:
    """Score one week (the latest by default) and write its predictions, weekly risk scores and alerts."""
    week = week or latest_week(features)
    scores, batch_id = _score_batch(
        features.filter(F.col("week_start") == F.lit(week).cast("date")), model, "week"
    )
    if batch_id is None:
        raise NoDataError(f"There are no feature rows for week {week}.")
    if not write:
        return scores.withColumn("alert_severity", alert_severity("risk_label"))

    def write_predictions_and_alerts() -> DataFrame:
        return create_alerts(
            warehouse,
            append_predictions(
                warehouse, with_predicted_at(scores, run_time), batch_id
            ),
            batch_id,
        )

    alerts, _ = run_concurrently(
        warehouse.spark,
        write_predictions_and_alerts,
        lambda: update_risk(warehouse, scores),
    )
    return scores.join(
        alerts.selectExpr("student_id", "severity AS alert_severity"),
        "student_id",
        "left",
    )


def score_request(
    features: DataFrame,
    model: DropoutModel,
    warehouse: Warehouse,
    *,
    week: date | None = None,
    students: DataFrame | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Score ``students`` for one week and write the predictions. Defaults to all students and the latest week."""
    week = week or latest_week(features)
    week_df = features.filter(F.col("week_start") == F.lit(week).cast("date"))
    if students is not None:
        week_df = week_df.join(
            students.select("student_id").distinct(), "student_id", "left_semi"
        )
    scores, batch_id = _score_batch(week_df, model, "request")
    if batch_id is None:
        log.warning(
            "The request matches no feature row of week %s; nothing was stored.", week
        )
    else:
        append_predictions(warehouse, with_predicted_at(scores, run_time), batch_id)
    return scores


def score_latest(
    features: DataFrame,
    model: DropoutModel,
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    """Score the latest row for each student and write the predictions with a snapshot of the input features."""
    scores, batch_id = _score_batch(
        with_snapshot(get_latest_rows(features, 1)),
        model,
        "newest",
        "features_snapshot",
    )
    if batch_id is not None:
        append_predictions(warehouse, with_predicted_at(scores, run_time), batch_id)
    return scores


def backfill_risk(
    features: DataFrame, model: DropoutModel, warehouse: Warehouse
) -> None:
    """Score every feature row and overwrite the weekly table's risk scores with the results."""
    table = warehouse.table("weekly_features")
    scores = (
        model.require_source(PLATFORM)
        .score(features)
        .select(*STUDENT_WEEK, "dropout_prob")
    )
    risk_score = F.coalesce("dropout_prob", "dropout_risk_score")
    table.rewrite(
        table.read()
        .join(scores, list(STUDENT_WEEK), "left")
        .withColumn("dropout_risk_score", risk_score)
    )


def _score_batch(
    df: DataFrame, model: DropoutModel, job_name: str, *extra_cols: str
) -> tuple[DataFrame, str | None]:
    """Return the checkpointed scores and their batch id. The id is ``None`` if ``df`` is empty."""
    row_hash = F.xxhash64(*STUDENT_WEEK, *MODEL_FEATURES).alias("_content")
    scores = checkpoint(
        model.require_source(PLATFORM)
        .score(df)
        .select(*SCORE_COLUMNS, *extra_cols, row_hash)
    )
    digest, *counts = scores.agg(F.hex(F.bit_xor("_content")), *risk_counts()).first()
    log.info(
        "Scored %d rows: %s", sum(counts), dict(zip(RISK_LEVELS, counts, strict=True))
    )
    return scores.drop("_content"), (
        f"{job_name}-{model.uid}-{digest}" if digest else None
    )
