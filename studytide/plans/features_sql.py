"""DuckDB reference queries for ``features``."""

from studytide.plans.common_sql import (
    FEATURE_COLUMNS,
    DROPOUT_CONDITION,
    TREND_COLUMNS,
    WEEKLY_EVENT_MEASURES,
    MEASURE_COLUMNS,
    STORED_FEATURES,
    render_per_column,
    labelled_features_sql,
    truncate_to_week,
    trends_sql,
)

FEATURE_STORE = labelled_features_sql(f"({trends_sql(f'({WEEKLY_EVENT_MEASURES})')})")

WEEKLY_TRENDS = f"SELECT student_id, week_start, {TREND_COLUMNS} FROM ({trends_sql('weekly_features')})"

LABELLED_ROWS = labelled_features_sql(
    "(SELECT student_id, week_start FROM weekly_features)"
)

RECENT_WEEKS = f"SELECT * FROM ({WEEKLY_EVENT_MEASURES}) QUALIFY week_start >= max(week_start) OVER () - 28"

UPSERTED_WEEKS = f"""
SELECT student_id, week_start, {render_per_column(MEASURE_COLUMNS, "if(e.student_id IS NULL, w.@, e.@) AS @")},
    dropout_risk_score::DOUBLE AS dropout_risk_score,
    CASE WHEN w.id IS NULL THEN 'inserted' WHEN e.student_id IS NULL THEN 'kept' ELSE 'updated' END
        AS merge_action
FROM (SELECT * FROM ({WEEKLY_EVENT_MEASURES}) SEMI JOIN students USING (student_id)) e
FULL JOIN weekly_features w USING (student_id, week_start)"""

EXPANDED_EVENTS = """
WITH weeks AS (
    SELECT *, greatest(quiz_attempts, 0) AS attempts,
        least(greatest(floor(attempts * coalesce(quiz_pass_rate, 0)), 0), attempts)::INT AS passes
    FROM weekly_features
), runs AS (
    SELECT student_id, week_start, avg_score,
        unnest(['login', 'video_view', 'quiz_attempt', 'quiz_pass', 'quiz_fail', 'assignment_submit',
            'assignment_late']) AS event_type,
        unnest([login_count, videos_watched, attempts, passes, attempts - passes, assignments_on_time,
            assignments_late]) AS n,
        unnest([2700, 900, 600, NULL, NULL, NULL, NULL]) AS duration_sec,
        unnest([NULL, NULL, 60, 60, 60, 65, 50]) AS fallback
    FROM weeks
)
SELECT student_id, week_start, event_type, unnest(range(1, n + 1))::INT AS seq,
    to_timestamp(epoch(week_start)) AS event_ts, duration_sec,
    if(fallback IS NULL, NULL, coalesce(nullif(avg_score, 0), fallback))::DOUBLE AS score
FROM runs WHERE n > 0"""

STORE_SUMMARY = f"""
SELECT count(*) AS n_rows, count(DISTINCT student_id) AS n_students, count(DISTINCT week_start) AS n_weeks,
    count(DISTINCT cohort_id) AS n_cohorts, min(week_start) AS first_week, max(week_start) AS last_week,
    count(*) FILTER ({DROPOUT_CONDITION}) AS n_positive, avg({DROPOUT_CONDITION}::INT) AS label_rate
FROM weekly_features LEFT JOIN students USING (student_id)"""

LATEST_FEATURES = f"""
SELECT student_id, week_start, {render_per_column(FEATURE_COLUMNS, "@::DOUBLE AS @")} FROM ({STORED_FEATURES})
QUALIFY week_start = max(week_start) OVER (PARTITION BY student_id)"""

_COUNT_COLUMNS = "login_count, videos_watched, quiz_attempts, forum_posts, assignments_on_time, assignments_late"
_DECIMAL_COLUMNS = "total_time_min, quiz_pass_rate, avg_score, dropout_risk_score"
LAST_KNOWN_MEASURES = f"""
SELECT student_id, last_week, {MEASURE_COLUMNS}, dropout_risk_score,
    CASE WHEN dropout_risk_score > 0.65 THEN 'critical' WHEN dropout_risk_score > 0.4 THEN 'high'
        WHEN dropout_risk_score > 0.2 THEN 'medium' WHEN dropout_risk_score <= 0.2 THEN 'low' END
        AS risk_level
FROM (
    SELECT student_id, max(week_start) AS last_week, {render_per_column(_COUNT_COLUMNS, "arg_max(@, week_start)::BIGINT AS @")},
        {render_per_column(_DECIMAL_COLUMNS, "arg_max(@, week_start)::DOUBLE AS @")}
    FROM weekly_features GROUP BY student_id
)"""

EXACT_ACTIVE_STUDENTS = f"""
WITH seen AS (
    SELECT student_id, {truncate_to_week("event_ts")} AS week_start, max(event_ts) AS last_event_ts
    FROM lms_events WHERE student_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT week_start, count(*) AS active_students,
    (SELECT count(DISTINCT student_id) FROM seen earlier WHERE earlier.week_start <= seen.week_start)
        AS students_to_date,
    max(last_event_ts) AS last_event_ts
FROM seen GROUP BY week_start"""

PAYLOAD_USAGE = """
SELECT if(json_type(doc, '$.device') = 'VARCHAR', doc ->> '$.device', 'unknown') AS device,
    if(json_type(doc, '$.client.app') = 'VARCHAR', doc ->> '$.client.app', 'unknown') AS app,
    count(*) AS n_events, count(DISTINCT student_id) AS n_students,
    avg(if(json_type(doc, '$.latency_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.latency_ms' AS DOUBLE), NULL)) AS avg_latency_ms
FROM (SELECT DISTINCT event_id, student_id, if(json_valid(metadata), metadata, NULL) AS doc FROM lms_events)
GROUP BY ALL"""
