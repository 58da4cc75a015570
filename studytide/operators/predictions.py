"""Query the prediction history and derive alerts and weekly risk from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import RISK_LEVELS, STUDENT_WEEK
from studytide.functions.dates import utc_midnight, utc_monday
from studytide.functions.numeric import safe_divide
from studytide.functions.risk import (
    ALERT_SEVERITIES,
    DEFAULT_THRESHOLD,
    format_alert_message,
    alert_severity,
    risk_label,
)
from studytide.operators.ordering import first_per_key

ALERT_TYPE = "dropout_risk"


def newest_first() -> list[Column]:
    """Return the newest-first sort order for predictions. A null timestamp is treated as the newest."""
    return [F.desc_nulls_first("predicted_at"), F.desc("prediction_id")]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each student."""
    return first_per_key(predictions, ["student_id"], newest_first())


def with_latest_risk(students: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join each student to their latest prediction; its columns are null if they have none."""
    return students.join(latest_predictions(predictions), "student_id", "left")


def weekly_risk(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction made for each student in each week."""
    with_week = predictions.dropna(subset=["predicted_at"]).withColumn(
        "week_start", utc_monday("predicted_at")
    )
    return first_per_key(with_week, STUDENT_WEEK, newest_first())


def latest_week_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions made in the same week as the latest one."""
    latest_week_start = predictions.agg(utc_monday(F.max("predicted_at"))).first()[0]
    return predictions.filter(
        F.col("predicted_at") >= utc_midnight(F.lit(latest_week_start).cast("date"))
    )


def relabel(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Recompute each prediction's risk label using ``threshold`` and compare it with the stored label."""
    label = risk_label("dropout_prob", threshold)
    return predictions.select(
        "prediction_id",
        "student_id",
        "dropout_prob",
        F.col("risk_label").alias("stored_label"),
        label.alias("risk_label"),
        (~label.eqNullSafe(F.col("risk_label"))).alias("changed"),
    )


def risk_counts() -> list[Column]:
    """Return one row count aggregate per risk level, aliased to the level's name."""
    return [
        F.count_if(F.col("risk_label") == level).alias(level) for level in RISK_LEVELS
    ]


def risk_distribution(rows: DataFrame) -> DataFrame:
    """Return the count and share of each of the four risk levels, including levels with no rows."""
    counts = rows.agg(*risk_counts()).withColumn("total", sum(map(F.col, RISK_LEVELS)))
    level_counts = counts.unpivot(
        "total", list(RISK_LEVELS), "risk_label", "n_students"
    )
    return level_counts.select(
        "risk_label", "n_students", safe_divide("n_students", "total").alias("share")
    )


def build_risk_alerts(predictions: DataFrame) -> DataFrame:
    """Filter to high and critical predictions and add their alert columns.

    The message uses ``scored_week`` if available, falling back to the week of ``predicted_at``.
    """
    week = utc_monday("predicted_at")
    if "scored_week" in predictions.columns:
        week = F.coalesce("scored_week", week)
    should_alert = (
        F.col("risk_label").isin(*ALERT_SEVERITIES) & F.col("predicted_at").isNotNull()
    )
    return predictions.filter(should_alert).withColumns(
        {
            "alert_type": F.lit(ALERT_TYPE),
            "severity": alert_severity("risk_label"),
            "message": format_alert_message("risk_label", "dropout_prob", week),
            "triggered_at": F.col("predicted_at"),
        }
    )
