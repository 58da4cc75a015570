"""Building blocks of the DuckDB statements that the tests compare queries with.

The statements share no code with the queries, and round by exact integer arithmetic.
"""

MEASURE_COLUMNS = (
    "login_count, total_time_min, videos_watched, quiz_attempts, quiz_pass_rate, avg_score, "
    "forum_posts, assignments_on_time, assignments_late"
)
CORE_MEASURE_COLUMNS = "login_count, total_time_min, quiz_pass_rate, avg_score"
ATTRIBUTE_COLUMNS = "entry_grade, has_job, scholarship, distance_km, age, gender_enc"
VALID_EVENT_TYPES = (
    "('login', 'logout', 'video_view', 'quiz_attempt', 'quiz_pass', 'quiz_fail', 'forum_post', "
    "'forum_reply', 'assignment_submit', 'assignment_late', 'resource_download', "
    "'live_session_join', 'live_session_leave')"
)
VALID_STATUSES = "('enrolled', 'graduated', 'dropped_out', 'suspended')"


def render_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """``template`` once for each of the comma-separated ``columns``, which stands in for ``@``."""
    return separator.join(template.replace("@", name) for name in columns.split(", "))


def _round_ratio(
    numerator: str, denominator: str, places: int, half_goes_up: str
) -> str:
    top = f"abs((({numerator})::DECIMAL(30, 6) * 1000000)::HUGEINT) * {10**places}"
    bottom = f"(nullif({denominator}, 0)::HUGEINT * 1000000)"
    whole = f"({top} // {bottom})"
    twice_rest = f"2 * ({top} % {bottom})"
    up = f"{twice_rest} > {bottom} OR {twice_rest} = {bottom} AND {half_goes_up.format(whole=whole)}"
    return f"((sign({numerator}) * ({whole} + ({up})::INT))::DOUBLE / {10**places})"


def round_half_even(numerator: str, denominator: str, places: int) -> str:
    return _round_ratio(numerator, denominator, places, "{whole} % 2 = 1")


def round_half_away(numerator: str, denominator: str, places: int) -> str:
    return _round_ratio(numerator, denominator, places, "true")


def truncate_to_week(instant: str) -> str:
    return f"date_trunc('week', make_timestamp(epoch_us({instant})))::DATE"


def trends_sql(source: str) -> str:
    return f"""SELECT *,
        {render_per_column(CORE_MEASURE_COLUMNS, "avg(@) OVER (w ROWS 3 PRECEDING)::DOUBLE AS @_trend4")},
        {render_per_column(CORE_MEASURE_COLUMNS, "(@::DECIMAL(18, 4) - lag(@::DECIMAL(18, 4)) OVER w)::DOUBLE AS @_delta")}
    FROM {source} WINDOW w AS (PARTITION BY student_id ORDER BY week_start)"""


def labelled_features_sql(source: str, students: str = "students") -> str:
    return f"""SELECT w.*, coalesce(s.cohort_id, 1) AS cohort_id,
        coalesce(s.entry_grade, 12)::DOUBLE AS entry_grade,
        coalesce(s.has_job::INT, 0) AS has_job, coalesce(s.scholarship::INT, 0) AS scholarship,
        coalesce(s.distance_km, 0)::DOUBLE AS distance_km, coalesce(s.age, 23)::INT AS age,
        CASE s.gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'Other' THEN 2 ELSE -1 END AS gender_enc,
        coalesce(s.status = 'dropped_out'
            AND (s.dropout_date >= w.week_start OR count(s.dropout_date) OVER () = 0), false)::INT
            AS label_dropout
    FROM {source} w LEFT JOIN {students} s USING (student_id)"""


def alerts_sql(source: str) -> str:
    return f"""SELECT prediction_id, student_id, 'dropout_risk' AS alert_type,
        if(risk_label = 'high', 'warning', 'critical') AS severity,
        'Risque de décrochage ' || upper(risk_label) || ' (prob='
            || {round_half_even("100 * dropout_prob", "1", 0)}::INT || '%) — semaine ' || {truncate_to_week("predicted_at")}
            AS message,
        predicted_at AS triggered_at
    FROM {source} WHERE risk_label IN ('high', 'critical') AND predicted_at IS NOT NULL"""


TREND_COLUMNS = f"{render_per_column(CORE_MEASURE_COLUMNS, '@_trend4')}, {render_per_column(CORE_MEASURE_COLUMNS, '@_delta')}"
FEATURE_COLUMNS = f"{MEASURE_COLUMNS}, {TREND_COLUMNS}, {ATTRIBUTE_COLUMNS}"
STORED_FEATURES = labelled_features_sql(f"({trends_sql('weekly_features')})")
DROPOUT_CONDITION = (
    "coalesce(status = 'dropped_out' AND dropout_date >= week_start, false)"
)

WEEKLY_EVENT_MEASURES = f"""
SELECT student_id, week_start, login_count, {round_half_even("seconds", "60", 2)} AS total_time_min,
    videos_watched, quiz_attempts, {round_half_even("passes", "quiz_attempts", 4)} AS quiz_pass_rate,
    {round_half_even("points", "scores", 2)} AS avg_score, forum_posts, assignments_on_time, assignments_late
FROM (
    SELECT student_id, {truncate_to_week("event_ts")} AS week_start,
        count(*) FILTER (event_type = 'login') AS login_count,
        coalesce(sum(duration_sec) FILTER (event_type = 'login'), 0) AS seconds,
        count(*) FILTER (event_type = 'video_view') AS videos_watched,
        count(*) FILTER (event_type = 'quiz_attempt') AS quiz_attempts,
        count(*) FILTER (event_type = 'quiz_pass') AS passes,
        sum(score) AS points, count(score) AS scores,
        count(*) FILTER (event_type IN ('forum_post', 'forum_reply')) AS forum_posts,
        count(*) FILTER (event_type = 'assignment_submit') AS assignments_on_time,
        count(*) FILTER (event_type = 'assignment_late') AS assignments_late
    FROM (SELECT DISTINCT * FROM lms_events)
    WHERE student_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)"""

LATEST_PREDICTIONS = """
SELECT * FROM predictions
QUALIFY row_number() OVER (
    PARTITION BY student_id ORDER BY predicted_at DESC NULLS FIRST, prediction_id DESC) = 1"""

_ENGAGEMENT_POINTS = """2 * least(greatest(coalesce(login_count, 0), 0), 15)
    + 0.1 * least(greatest(coalesce(total_time_min, 0), 0), 300)
    + 40 * least(greatest(coalesce(quiz_pass_rate, 0), 0), 1)"""
WEEKLY_ENGAGEMENT = f"""
SELECT *, {round_half_even("points", "1", 1)} AS engagement
FROM (SELECT *, {_ENGAGEMENT_POINTS} AS points FROM weekly_features)"""
