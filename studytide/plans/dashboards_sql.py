"""DuckDB reference queries for ``dashboards``."""

from studytide.plans.common_sql import (
    WEEKLY_ENGAGEMENT,
    LATEST_PREDICTIONS,
    render_per_column,
    round_half_away,
    round_half_even,
)

_STUDENTS_WITH_RISK = (
    f"SELECT * FROM students LEFT JOIN ({LATEST_PREDICTIONS}) USING (student_id)"
)
_SCOPED_STUDENTS = f"""
SELECT 'all' AS scope, 0 AS scope_id, * FROM ({_STUDENTS_WITH_RISK})
UNION ALL SELECT 'cohort', cohort_id, * FROM ({_STUDENTS_WITH_RISK}) SEMI JOIN cohorts USING (cohort_id)"""
_LATEST_ENGAGEMENT = f"""
SELECT student_id, engagement FROM ({WEEKLY_ENGAGEMENT})
QUALIFY week_start = max(week_start) OVER (PARTITION BY student_id)"""
_RISK_LEVELS = "low, medium, high, critical"
_ENGAGEMENT_BAND = "CASE WHEN {0} < 30 THEN 'red' WHEN {0} < 55 THEN 'orange' WHEN {0} < 75 THEN 'yellow' ELSE 'green' END"

STUDENT_OVERVIEW = f"""
SELECT student_id, cohort_id, status, dropout_prob::DOUBLE AS dropout_prob, risk_label,
    (SELECT count(*) FROM alerts a WHERE a.student_id = s.student_id AND resolved_at IS NULL) AS open_alerts
FROM ({_STUDENTS_WITH_RISK}) s"""

PROGRESS_SERIES = f"""
SELECT student_id, week_start, engagement AS engagement_score, {_ENGAGEMENT_BAND.format("engagement")} AS band,
    coalesce(avg_score, 0)::DOUBLE AS score, coalesce(100 * quiz_pass_rate, 0)::DOUBLE AS pass_pct,
    total_time_min::DOUBLE AS total_time_min
FROM ({WEEKLY_ENGAGEMENT})"""

STUDENT_PAGES = f"""
SELECT student_id, row_number() OVER (ORDER BY student_id) AS position, (position + 49) // 50 AS page,
    count(*) OVER () AS total, cohort_id, first_name, last_name, email, dropout_prob, predicted_at,
    model_version
FROM ({_STUDENTS_WITH_RISK}) WHERE status = 'enrolled' AND risk_label = 'medium'"""

STUDENT_DETAILS = f"""
SELECT student_id, cohort_id, email, status, dropout_date,
    if(prediction_id IS NULL, NULL, struct_pack(
        prediction_id, dropout_prob := dropout_prob::DOUBLE, risk_label, model_version, predicted_at))
        AS latest_risk,
    coalesce(weeks[:12], []) AS weekly_trend
FROM ({_STUDENTS_WITH_RISK}) LEFT JOIN (
    SELECT student_id, list(struct_pack(week_start, login_count, total_time_min := total_time_min::DOUBLE,
        quiz_pass_rate := quiz_pass_rate::DOUBLE, avg_score := avg_score::DOUBLE, forum_posts,
        dropout_risk_score := dropout_risk_score::DOUBLE) ORDER BY week_start DESC) AS weeks
    FROM weekly_features GROUP BY student_id
) USING (student_id)"""

PROFILE_CARDS = f"""
SELECT student_id, first_name, last_name, status, name AS cohort_name, dropout_prob, risk_label,
    coalesce(engagement, 50) AS last_engagement, {_ENGAGEMENT_BAND.format("last_engagement")} AS band
FROM ({_STUDENTS_WITH_RISK}) LEFT JOIN cohorts USING (cohort_id) LEFT JOIN ({_LATEST_ENGAGEMENT}) USING (student_id)"""

PREDICTION_PAGE = """
SELECT prediction_id,
    row_number() OVER (ORDER BY predicted_at DESC NULLS FIRST, prediction_id DESC) AS position,
    count(*) OVER () AS total, student_id, model_version, dropout_prob, predicted_at
FROM predictions WHERE risk_label = 'critical' QUALIFY position BETWEEN 21 AND 120"""

OPEN_ALERT_PAGES = """
SELECT alert_id, row_number() OVER (ORDER BY triggered_at DESC NULLS FIRST, alert_id DESC) AS position,
    (position + 99) // 100 AS page, count(*) OVER () AS total, student_id, alert_type, severity, message,
    triggered_at
FROM alerts WHERE resolved_at IS NULL"""

_STUDENT_COUNTS = f"""count(student_id) AS total_students, count(*) FILTER (status <> 'dropped_out') AS active_students,
    count(*) FILTER (status = 'dropped_out') AS dropout_count,
    {round_half_away("dropout_count", "total_students", 4)} AS dropout_rate"""

COHORT_DIRECTORY = f"""
SELECT cohort_id, name, start_date, end_date, program, capacity, {_STUDENT_COUNTS}
FROM cohorts LEFT JOIN students USING (cohort_id) GROUP BY 1, 2, 3, 4, 5, 6"""

COHORT_STUDENT_WEEKS = f"""
SELECT * FROM (
    SELECT cohort_id, {_STUDENT_COUNTS}
    FROM cohorts LEFT JOIN students USING (cohort_id) LEFT JOIN weekly_features USING (student_id) GROUP BY 1
) counted (cohort_id, student_weeks, active_weeks, dropout_weeks, dropout_share)"""

COHORT_REPORT = f"""
SELECT * EXCLUDE (end_date) FROM ({COHORT_DIRECTORY})
LEFT JOIN (
    SELECT cohort_id, {round_half_away("sum(login_count)", "count(login_count)", 2)} AS avg_login_week,
        {round_half_away("sum(avg_score)", "count(avg_score)", 2)} AS avg_score
    FROM weekly_features JOIN students USING (student_id) GROUP BY 1
) USING (cohort_id)
JOIN (
    SELECT cohort_id,
        struct_pack({render_per_column(_RISK_LEVELS, "@ := count(*) FILTER (risk_label = '@')")}) AS risk_distribution
    FROM cohorts LEFT JOIN ({_STUDENTS_WITH_RISK}) USING (cohort_id) GROUP BY 1
) USING (cohort_id)"""

RECENT_ENGAGEMENT = f"""
SELECT cohort_id, week_start, {round_half_away("sum(login_count)", "count(login_count)", 2)} AS avg_logins,
    {round_half_away("sum(total_time_min)", "count(total_time_min)", 2)} AS avg_time_min,
    {round_half_away("sum(quiz_pass_rate)", "count(quiz_pass_rate)", 4)} AS avg_quiz_pass,
    {round_half_away("median(dropout_risk_score::DOUBLE)", "1", 4)} AS dropout_risk_p50
FROM weekly_features JOIN students USING (student_id) WHERE cohort_id IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY cohort_id ORDER BY week_start DESC) <= 16"""

DROPOUT_BY_NAME = f"""
SELECT *, row_number() OVER (ORDER BY dropout_pct, name) AS position
FROM (
    SELECT name, count(*) AS total, count(*) FILTER (status = 'dropped_out') AS dropouts,
        {round_half_even("100 * dropouts", "total", 1)} AS dropout_pct
    FROM students JOIN cohorts USING (cohort_id) WHERE name IS NOT NULL GROUP BY name
)"""

PLATFORM_KPIS = f"""
SELECT count(*) AS total_students, count(*) FILTER (status IS DISTINCT FROM 'dropped_out') AS active_students,
    count(*) FILTER (status = 'dropped_out') AS dropouts, dropouts / greatest(count(*), 1) AS dropout_rate,
    (SELECT avg(engagement) FROM ({_LATEST_ENGAGEMENT})) AS avg_engagement,
    (SELECT count(*) FROM alerts WHERE resolved_at IS NULL) AS open_alerts,
    {render_per_column(_RISK_LEVELS, "count(*) FILTER (risk_label = '@') AS risk_@")}
FROM ({_STUDENTS_WITH_RISK})"""

_RISK_RANK = "row_number() OVER (PARTITION BY scope, scope_id ORDER BY dropout_prob DESC NULLS LAST, student_id)"

TOP_RISK_STUDENTS = f"""
SELECT scope, student_id, cohort_id, {_RISK_RANK}::INT AS rank, first_name, last_name, dropout_prob, risk_label,
    printf('%.1f%%', {round_half_even("100 * dropout_prob", "1", 1)}) AS prob_text
FROM ({_SCOPED_STUDENTS}) WHERE risk_label IN ('high', 'critical') QUALIFY rank <= 10"""

HEATMAP = f"""
WITH ranked AS (SELECT scope, scope_id, student_id, cohort_id, {_RISK_RANK} AS place FROM ({_SCOPED_STUDENTS})),
cells AS (
    SELECT *, dense_rank() OVER newest AS slot, first(week_start) OVER newest AS last_week
    FROM ranked JOIN ({WEEKLY_ENGAGEMENT}) USING (student_id)
    WINDOW newest AS (PARTITION BY scope, scope_id ORDER BY week_start DESC)
)
SELECT scope, student_id, cohort_id, last_week,
    {render_per_column("1, 2, 3, 4, 5, 6, 7, 8", "sum(if(slot = @, engagement, 0)) AS week_@")}
FROM cells WHERE place <= 40 AND slot <= 8 GROUP BY ALL"""
