"""Engagement score (0..100) and colour band for a student-week."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    as_column,
    zero_if_null,
    round_ratio,
    to_fixed_point,
)

# Measure -> (cap, weight). A value at or above the cap scores the full weight.
ENGAGEMENT_COMPONENTS = {
    "login_count": (15, 30),
    "total_time_min": (300, 30),
    "quiz_pass_rate": (1, 40),
}
# Exclusive upper bound of each band; all remaining scores are green.
BAND_THRESHOLDS = {"red": 30, "orange": 55, "yellow": 75}
NEUTRAL_ENGAGEMENT = 50.0


def engagement_score() -> Column:
    """Compute a weighted score from logins, time and quiz pass rate, to one decimal. Nulls count as 0."""
    scaled_score = sum(
        F.least(
            F.greatest(zero_if_null(to_fixed_point(measure)), F.lit(0)),
            F.lit(cap * FIXED_POINT_SCALE),
        )
        * (10 * weight / cap)
        for measure, (cap, weight) in ENGAGEMENT_COMPONENTS.items()
    )
    return round_ratio(scaled_score, 10 * FIXED_POINT_SCALE, 1)


def engagement_band(score: Column | str) -> Column:
    """Map a score to its dashboard colour band, preserving nulls."""
    score = as_column(score)
    band_cases = [
        F.when(score < threshold, band) for band, threshold in BAND_THRESHOLDS.items()
    ]
    return F.coalesce(*band_cases, F.when(score.isNotNull(), "green"))
