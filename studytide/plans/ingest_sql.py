"""DuckDB reference queries for the ``ingest`` plans."""

from studytide.plans.common_sql import (
    round_half_even,
    labelled_features_sql,
    trends_sql,
)

_RECORDS = (
    "SELECT *, row_number() OVER (ORDER BY record_no) AS student_id FROM degree_records"
)

DEGREE_STUDENTS = f"""
WITH courses AS (
    SELECT course, 4 * (row_number() OVER (ORDER BY course) - 1) // count(*) OVER () + 1 AS cohort_id
    FROM (SELECT DISTINCT course FROM degree_records WHERE course IS NOT NULL)
)
SELECT student_id, cohort_id, CASE gender WHEN 1 THEN 'M' WHEN 0 THEN 'F' ELSE 'Other' END AS gender,
    age_at_enrollment AS age, coalesce(scholarship_holder <> 0, false) AS scholarship,
    coalesce(daytime_attendance = 0, false) AS has_job,
    if(admission_grade IS NULL, NULL, least(greatest(admission_grade / 10, 0), 20))::DOUBLE AS entry_grade,
    CASE target WHEN 'Dropout' THEN 'dropped_out' WHEN 'Graduate' THEN 'graduated' ELSE 'enrolled' END
        AS status,
    (target IS NOT DISTINCT FROM 'Dropout')::INT AS label_dropout,
    'degree_' || student_id || '@example.org' AS email
FROM ({_RECORDS}) LEFT JOIN courses USING (course)"""


def _build_semester_sql(semester: int, week_start: str) -> str:
    return f"""SELECT student_id, target, DATE '{week_start}' AS week_start,
        coalesce(sem{semester}_grade, 0) AS grade, coalesce(sem{semester}_approved, 0)::BIGINT AS approved,
        coalesce(nullif(sem{semester}_enrolled, 0), 1) AS enrolled,
        coalesce(sem{semester}_evaluations, 0)::BIGINT AS evaluations
    FROM ({_RECORDS})"""


DEGREE_SNAPSHOTS = f"""
SELECT student_id, week_start, least(evaluations, 15) AS login_count,
    (45 * login_count)::DOUBLE AS total_time_min, trunc(0.4 * login_count)::BIGINT AS videos_watched,
    evaluations AS quiz_attempts,
    least(greatest({round_half_even("approved", "greatest(enrolled, 1)", 4)}, 0), 1) AS quiz_pass_rate,
    least(greatest({round_half_even("5 * grade", "1", 2)}, 0), 100) AS avg_score,
    0::BIGINT AS forum_posts, approved AS assignments_on_time,
    greatest(enrolled - approved, 0) AS assignments_late,
    (target IS NOT DISTINCT FROM 'Dropout')::INT AS label_dropout
FROM ({_build_semester_sql(1, "2022-12-26")} UNION ALL {_build_semester_sql(2, "2023-04-17")})"""

VLE_STUDENTS = """
SELECT id_student AS student_id,
    if(code_presentation IS NULL, 1, (dense_rank() OVER (ORDER BY code_presentation NULLS LAST) - 1) % 4 + 1)
        AS cohort_id,
    if(gender IN ('M', 'F'), gender, 'Other') AS gender,
    CASE age_band WHEN '0-35' THEN 25 WHEN '35-55' THEN 45 WHEN '55<=' THEN 60 ELSE 28 END AS age,
    false AS scholarship, disability IS NOT DISTINCT FROM 'Y' AS has_job,
    least(greatest(14 - coalesce(num_of_prev_attempts, 0), 8), 20)::DOUBLE AS entry_grade,
    CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 'dropped_out'
        WHEN final_result IN ('Pass', 'Distinction') THEN 'graduated' ELSE 'enrolled' END AS status,
    (status = 'dropped_out')::INT AS label_dropout, 'vle_' || id_student || '@example.org' AS email
FROM vle_enrolments
WHERE row_no IN (SELECT min(row_no) FROM vle_enrolments WHERE id_student IS NOT NULL GROUP BY id_student)"""


def _parse_number_sql(column: str) -> str:
    is_numeric = rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')"
    return f"if({is_numeric}, TRY_CAST(trim({column}) AS DECIMAL(18, 6)), 0)"


_VLE_WEEK = f"DATE '2020-02-03' + 7 * greatest(floor({_parse_number_sql('day_offset')} / 7), 0)::INT"
_VLE_ROWS = f"""
WITH clicks AS (
    SELECT id_student AS student_id, {_VLE_WEEK} AS week_start, count(sum_click) AS n,
        coalesce(sum(sum_click), 0) AS clicks
    FROM vle_activity WHERE id_student IS NOT NULL GROUP BY ALL
), marks AS (
    SELECT id_student AS student_id, {_VLE_WEEK} AS week_start, count(*) AS quiz_attempts,
        sum({_parse_number_sql("score")}) AS points, count(*) FILTER ({_parse_number_sql("score")} >= 40) AS passes
    FROM vle_submissions LEFT JOIN vle_assessments USING (id_assessment) GROUP BY ALL
)
SELECT student_id, week_start, least(n, 15) AS login_count,
    least(greatest(clicks / 2, 0), 600)::DOUBLE AS total_time_min,
    least(greatest({round_half_even("clicks", "20", 0)}, 0), 20)::BIGINT AS videos_watched, quiz_attempts,
    {round_half_even("passes", "quiz_attempts", 4)} AS quiz_pass_rate, points / quiz_attempts AS avg_score,
    0::BIGINT AS forum_posts, 0::BIGINT AS assignments_on_time, 0::BIGINT AS assignments_late,
    coalesce(label_dropout, 0) AS label_dropout, {round_half_even("points", "quiz_attempts", 2)} AS rounded_score
FROM clicks LEFT JOIN marks USING (student_id, week_start) LEFT JOIN ({VLE_STUDENTS}) USING (student_id)"""

VLE_WEEKLY = f"SELECT * EXCLUDE (rounded_score) FROM ({_VLE_ROWS})"


def _build_feature_store_sql(totals_sql: str, students_sql: str) -> str:
    measures_sql = f"""
    SELECT student_id, week_start, logins AS login_count, (45 * logins)::DOUBLE AS total_time_min,
        videos AS videos_watched, a AS quiz_attempts,
        {round_half_even("floor(a * quiz_pass_rate::DECIMAL(9, 4))", "a", 4)} AS quiz_pass_rate,
        CASE WHEN a + o + l = 0 THEN NULL WHEN avg_score <> 0 THEN rounded_score
            ELSE {round_half_even("120 * a + 65 * o + 50 * l", "2 * a + o + l", 2)} END AS avg_score,
        forum_posts, o AS assignments_on_time, l AS assignments_late
    FROM (
        SELECT *, greatest(login_count, 0) AS logins, greatest(videos_watched, 0) AS videos,
            greatest(quiz_attempts, 0) AS a, greatest(assignments_on_time, 0) AS o,
            greatest(assignments_late, 0) AS l
        FROM ({totals_sql})
    ) WHERE logins + videos + a + o + l > 0"""
    students_subquery = f"(SELECT *, 0 AS distance_km, NULL::DATE AS dropout_date FROM ({students_sql}))"
    return labelled_features_sql(
        f"({trends_sql(f'({measures_sql})')})", students_subquery
    )


DEGREE_FEATURES = _build_feature_store_sql(
    f"SELECT *, avg_score AS rounded_score FROM ({DEGREE_SNAPSHOTS})", DEGREE_STUDENTS
)
VLE_FEATURES = _build_feature_store_sql(_VLE_ROWS, VLE_STUDENTS)

STUDENTS_AFTER_CSV = """
SELECT * REPLACE (
    nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(email, '') AS email,
    nullif(gender, '') AS gender, nullif(status, '') AS status,
    if(regexp_full_match(enrollment_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *'),
        TRY_CAST(trim(enrollment_date) AS DATE), NULL) AS enrollment_date)
FROM students"""
