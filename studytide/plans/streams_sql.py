"""DuckDB SQL batch equivalents of the final tables produced by ``streams``."""

from studytide.plans.common_sql import (
    TREND_COLUMNS,
    WEEKLY_EVENT_MEASURES,
    CORE_MEASURE_COLUMNS,
    LATEST_PREDICTIONS,
    VALID_EVENT_TYPES,
    alerts_sql,
    truncate_to_week,
    trends_sql,
)

ACCEPTED_EVENTS = f"""
SELECT DISTINCT event_id, student_id, module_id, event_type, event_ts, {truncate_to_week("event_ts")} AS week_start,
    duration_sec, score
FROM lms_events
WHERE student_id IN (SELECT student_id FROM students) AND event_ts IS NOT NULL AND event_type IN {VALID_EVENT_TYPES}
    AND (module_id IS NULL OR module_id IN (SELECT module_id FROM modules))"""

WEEKLY_MEASURES = WEEKLY_EVENT_MEASURES

WEEKLY_TRENDS = f"""
SELECT student_id, week_start, {CORE_MEASURE_COLUMNS}, {TREND_COLUMNS} FROM ({trends_sql(f"({WEEKLY_EVENT_MEASURES})")})"""

COHORT_ENGAGEMENT = f"""
SELECT cohort_id, {truncate_to_week("event_ts")} AS week_start, count(DISTINCT student_id) AS active_students,
    count(*) FILTER (event_type = 'login') / active_students AS avg_logins,
    coalesce(sum(duration_sec) FILTER (event_type = 'login'), 0) / 60 / active_students AS avg_time_min
FROM (SELECT DISTINCT * FROM lms_events) JOIN students USING (student_id)
WHERE cohort_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2"""

RISK_ALERTS = alerts_sql("predictions")

LATEST_RISK = f"""
SELECT student_id, prediction_id, predicted_at, model_version, dropout_prob, risk_label
FROM ({LATEST_PREDICTIONS})"""
