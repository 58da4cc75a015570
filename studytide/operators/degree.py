"""Transform degree register records into the platform schema.

Each record covers one student's first year. The source has no student ids or cohorts, so both
are generated here.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import DROPPED_OUT, LABEL
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    clip,
    zero_if_null,
    round_ratio,
    to_fixed_point,
)
from studytide.functions.text import recode
from studytide.operators.ordering import number_rows, ordinal_encode
from studytide.sources.schemas import (
    DEGREE_RECORDS,
    INGESTED_STUDENTS,
    LABELLED_WEEKS,
    conform_to_schema,
)

N_COHORTS = 4
# Mappings from source codes to platform values.
GENDERS = {1: "M", 0: "F"}
OUTCOMES = {"Dropout": DROPPED_OUT, "Graduate": "graduated"}
# Each semester's snapshot is dated by its final week, as an offset from the start of the academic year.
YEAR_START = date(2022, 9, 5)
SEMESTER_END_WEEKS = {1: 16, 2: 32}
LAST_SNAPSHOT = YEAR_START + timedelta(weeks=SEMESTER_END_WEEKS[2])
# The source has no activity data, so each evaluation is a proxy for a login with a fixed duration and video count.
MAX_LOGINS = 15
MINUTES_PER_LOGIN = 45
VIDEOS_PER_LOGIN = 0.4


def number_records(records: DataFrame) -> DataFrame:
    """Assign ``student_id`` 1..n in source order. Missing columns are filled with nulls."""
    return number_rows(
        conform_to_schema(records, DEGREE_RECORDS), ["record_no"], "student_id"
    ).rows


def _status() -> Column:
    return recode("target", OUTCOMES, "enrolled")


def degree_students(numbered_records: DataFrame) -> DataFrame:
    """Build one student row per record, assigning cohorts by splitting the sorted courses into four equal buckets."""
    records, n_courses = ordinal_encode(numbered_records, "course", "course_rank")
    columns = {
        "cohort_id": F.expr(f"course_rank * {N_COHORTS} div {max(n_courses, 1)} + 1"),
        "gender": recode("gender", GENDERS, "Other"),
        "age": F.col("age_at_enrollment"),
        "scholarship": zero_if_null("scholarship_holder") != 0,
        "has_job": F.col("daytime_attendance").eqNullSafe(0),
        "entry_grade": clip(F.col("admission_grade") / 10, 0, 20),
        "status": _status(),
        LABEL: _status() == DROPPED_OUT,
        "email": F.concat(F.lit("degree_"), "student_id", F.lit("@example.org")),
    }
    return conform_to_schema(records.withColumns(columns), INGESTED_STUDENTS)


def degree_snapshots(numbered_records: DataFrame) -> DataFrame:
    """Build two weekly snapshot rows per record, one for each semester."""
    semesters = [
        F.struct(
            F.lit(YEAR_START + timedelta(weeks=end_week)).alias("week_start"),
            zero_if_null(to_fixed_point(f"sem{semester}_grade")).alias("grade"),
            zero_if_null(f"sem{semester}_approved").cast("bigint").alias("approved"),
            F.coalesce(F.nullifzero(f"sem{semester}_enrolled"), F.lit(1)).alias(
                "enrolled"
            ),
            zero_if_null(f"sem{semester}_evaluations")
            .cast("bigint")
            .alias("evaluations"),
        )
        for semester, end_week in SEMESTER_END_WEEKS.items()
    ]
    logins = F.least("evaluations", F.lit(MAX_LOGINS))
    measures = {
        "login_count": logins,
        "total_time_min": logins * MINUTES_PER_LOGIN,
        "videos_watched": (logins * VIDEOS_PER_LOGIN).cast("bigint"),
        "quiz_attempts": F.col("evaluations"),
        "quiz_pass_rate": clip(
            round_ratio("approved", F.greatest("enrolled", F.lit(1)), 4), 0, 1
        ),
        "avg_score": clip(
            round_ratio(F.col("grade") * 5, FIXED_POINT_SCALE, 2), 0, 100
        ),
        "forum_posts": F.lit(0),
        "assignments_on_time": F.col("approved"),
        "assignments_late": F.greatest(F.col("enrolled") - F.col("approved"), F.lit(0)),
        LABEL: _status() == DROPPED_OUT,
    }
    per_semester = numbered_records.select(
        "student_id", "target", F.inline(F.array(*semesters))
    )
    return conform_to_schema(per_semester.withColumns(measures), LABELLED_WEEKS)
