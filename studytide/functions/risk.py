"""Dropout labels, risk levels and alert messages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.columns import DROPPED_OUT
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    as_column,
    round_ratio,
    to_fixed_point,
)
from studytide.functions.text import recode

DEFAULT_THRESHOLD = 0.5
# Scores below this fraction of the alert threshold are low risk.
LOW_RISK_THRESHOLD_RATIO = Decimal("0.4")
# Exclusive lower bound of each risk level, used when the model threshold is unknown.
FIXED_RISK_THRESHOLDS = {"critical": 0.65, "high": 0.40, "medium": 0.20}
# Risk levels that trigger an alert, mapped to the alert severity.
ALERT_SEVERITIES = {"high": "warning", "critical": "critical"}
# Message shown to tutors. Placeholders: uppercase risk level, probability as a percentage, week.
ALERT_MESSAGE = "Risque de décrochage %s (prob=%s) — semaine %s"


def dropped_out() -> Column:
    """Return whether ``status`` marks the student as dropped out; never null."""
    return F.col("status").eqNullSafe(DROPPED_OUT)


def drops_out_on_or_after(week: Column | str) -> Column:
    """Return whether the student drops out in or after ``week``; never null."""
    return dropped_out() & (F.col("dropout_date") >= as_column(week)).eqNullSafe(True)


def risk_label(
    probability: Column | str, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Bucket a probability into four risk levels relative to the alert threshold. Lower bounds are inclusive."""
    probability = as_column(probability).cast("double")
    decimal_threshold = Decimal(str(threshold))
    return (
        F.when(probability < float(LOW_RISK_THRESHOLD_RATIO * decimal_threshold), "low")
        .when(probability < float(decimal_threshold), "medium")
        .when(probability < float((1 + decimal_threshold) / 2), "high")
        .when(probability.isNotNull(), "critical")
    )


def fixed_risk_level(score: Column | str) -> Column:
    """Bucket a score into four fixed risk levels, for use when the model threshold is unknown."""
    score = as_column(score).cast("double")
    level_cases = [
        F.when(score > threshold, level)
        for level, threshold in FIXED_RISK_THRESHOLDS.items()
    ]
    return F.coalesce(*level_cases, F.when(score.isNotNull(), "low"))


def alert_severity(label: Column | str) -> Column:
    """Map a risk level to its alert severity, or null if it does not trigger an alert."""
    return recode(label, ALERT_SEVERITIES)


def format_percent(probability: Column | str, decimals: int = 0) -> Column:
    """Format a probability as a percentage, such as ``87%`` or ``87.0%``."""
    percent = round_ratio(
        to_fixed_point(probability), FIXED_POINT_SCALE // 100, decimals
    )
    return F.concat(percent.cast(f"decimal(12,{decimals})").cast("string"), F.lit("%"))


def format_alert_message(
    label: Column | str, probability: Column | str, week: Column | str
) -> Column:
    """Format the alert message for a prediction."""
    week_text = as_column(week).cast("string")
    return F.format_string(
        ALERT_MESSAGE, F.upper(label), format_percent(probability), week_text
    )
