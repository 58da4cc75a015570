"""Common column expressions as SQL functions. Spark inlines them, so they add no overhead."""

from pyspark.sql import SparkSession

from studytide.functions.engagement import ENGAGEMENT_COMPONENTS
from studytide.functions.risk import DEFAULT_THRESHOLD, LOW_RISK_THRESHOLD_RATIO

_DECIMAL_TYPE = "DECIMAL(30, 18)"
_ENGAGEMENT_SQL = " + ".join(
    f"least(greatest({measure}, 0), {cap}) * {weight / cap}"
    for measure, (cap, weight) in ENGAGEMENT_COMPONENTS.items()
)
_FUNCTION_DEFINITIONS = (
    f"""risk_label(probability {_DECIMAL_TYPE}, threshold {_DECIMAL_TYPE} DEFAULT {DEFAULT_THRESHOLD}) RETURNS STRING RETURN
        CASE WHEN probability < {LOW_RISK_THRESHOLD_RATIO} * threshold THEN 'low'
            WHEN probability < threshold THEN 'medium'
            WHEN 2 * probability < 1 + threshold THEN 'high'
            WHEN probability IS NOT NULL THEN 'critical' END""",
    f"""engagement_score({", ".join(f"{measure} DECIMAL(18, 4)" for measure in ENGAGEMENT_COMPONENTS)})
        RETURNS DOUBLE RETURN bround({_ENGAGEMENT_SQL}, 1)""",
    """utc_monday(instant TIMESTAMP) RETURNS DATE RETURN
        next_day(date_from_unix_date(int(floor(unix_seconds(instant) / 86400))), 'Monday') - 7""",
)


def register_functions(spark: SparkSession) -> None:
    """Register ``risk_label``, ``engagement_score`` and ``utc_monday`` as temporary SQL functions."""
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
