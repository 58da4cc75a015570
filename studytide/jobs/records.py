"""Idempotent writes for predictions, alerts and weekly risk scores."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import DEFAULT_MODEL_VERSION, MEASURES, STUDENT_WEEK
from studytide.functions.risk import DEFAULT_THRESHOLD, risk_label
from studytide.functions.text import json_snapshot
from studytide.operators.ordering import SortOrder, first_per_key, number_rows
from studytide.operators.predictions import build_risk_alerts
from studytide.session import checkpoint, run_concurrently
from studytide.sources.table import Table
from studytide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_with_ids(
    table: Table, df: DataFrame, order_by: SortOrder, batch_id: str
) -> DataFrame:
    """Append ``df`` idempotently with sequential ids sorted by ``order_by``, and return the stored batch.

    Ids continue from the table's current maximum. The table is range-partitioned by id, so only the
    last partition is scanned to find it.
    """
    (id_col,) = table.keys
    if not table.has_batch(batch_id):
        partitions = sorted(
            table.partitions(), key=lambda name: int(name.partition("=")[2])
        )
        (max_id,), (numbered_df, n_rows) = run_concurrently(
            table.spark,
            table.read(partitions[-1:]).agg(F.max(id_col)).first,
            lambda: number_rows(df, order_by, id_col),
        )
        if n_rows:
            table.append(
                numbered_df.withColumn(id_col, F.col(id_col) + (max_id or 0)), batch_id
            )
    return table.read_batch(batch_id)


def with_predicted_at(scores: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a constant ``predicted_at`` timestamp for the run, defaulting to the current time."""
    return scores.withColumn("predicted_at", F.lit(run_time or datetime.now(UTC)))


def append_predictions(
    warehouse: Warehouse, scores: DataFrame, batch_id: str
) -> DataFrame:
    """Append student-week scores from ``with_predicted_at`` to the prediction history and return the new rows."""
    predictions = scores.withColumnRenamed("week_start", "scored_week")
    return append_with_ids(
        warehouse.table("predictions"),
        predictions,
        ["student_id", "scored_week"],
        batch_id,
    )


def record_weekly_scores(
    warehouse: Warehouse,
    weekly_df: DataFrame,
    batch_id: str,
    run_time: datetime | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Append precomputed weekly scores as predictions, using their measures as the feature snapshot."""
    scores = weekly_df.filter(F.col("dropout_risk_score").isNotNull()).select(
        *STUDENT_WEEK,
        F.lit(DEFAULT_MODEL_VERSION).alias("model_version"),
        F.col("dropout_risk_score").alias("dropout_prob"),
        risk_label("dropout_risk_score", threshold).alias("risk_label"),
        json_snapshot(MEASURES).alias("features_snapshot"),
    )
    return append_predictions(warehouse, with_predicted_at(scores, run_time), batch_id)


def create_alerts(
    warehouse: Warehouse, predictions: DataFrame, batch_id: str
) -> DataFrame:
    """Append an open alert for each high or critical prediction, and return the new rows."""
    alerts = append_with_ids(
        warehouse.table("alerts"),
        build_risk_alerts(predictions),
        ["prediction_id"],
        batch_id,
    )
    counts = alerts.agg(
        F.count("*"), F.count_if(F.col("severity") == "critical")
    ).first()
    log.info("Raised %d alerts, %d of them critical.", *counts)
    return alerts


def update_risk(warehouse: Warehouse, scores: DataFrame) -> None:
    """Set ``dropout_risk_score`` to ``dropout_prob`` in the weekly rows that match ``scores`` on student and week.

    Only the week partitions in ``scores`` are read and rewritten.
    """
    table = warehouse.table("weekly_features")
    risk_df = scores.select(
        *STUDENT_WEEK, F.col("dropout_prob").alias("dropout_risk_score")
    )
    table.upsert(
        table.read(table.partitions_of(risk_df))
        .drop("dropout_risk_score")
        .join(risk_df, list(STUDENT_WEEK))
    )


def resolve_alerts(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply the latest resolution request (``alert_id``, ``resolved_at``, ``resolved_by``) for each alert.

    Returns each requested id with its ``outcome``: resolved, overwritten if it was already resolved,
    or unknown. Unknown ids are not stored.
    """
    table = warehouse.table("alerts")
    latest_requests = first_per_key(
        requests, ["alert_id"], [F.desc("resolved_at"), "resolved_by"]
    )
    outcome = F.when(F.col("resolved_at").isNull(), "resolved").otherwise("overwritten")
    existing_df = table.read(table.partitions_of(requests))
    target_df = existing_df.withColumn("outcome", outcome).drop(
        "resolved_at", "resolved_by"
    )
    merged_df = checkpoint(
        latest_requests.select("alert_id", "resolved_at", "resolved_by").join(
            target_df, "alert_id", "left"
        )
    )
    table.upsert(merged_df.filter(F.col("outcome").isNotNull()))
    if n_unknown := merged_df.filter(F.col("outcome").isNull()).count():
        log.warning("%d requests name an alert that does not exist.", n_unknown)
    return merged_df.select(
        "alert_id", F.coalesce("outcome", F.lit("unknown")).alias("outcome")
    )
