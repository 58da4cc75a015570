"""Map virtual learning environment (VLE) enrolments, clicks and scores to the platform schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import DROPPED_OUT, LABEL
from studytide.functions.numeric import clip, zero_if_null, round_ratio
from studytide.functions.text import parse_number, recode
from studytide.operators.joins import Lookup
from studytide.operators.ordering import first_per_key, ordinal_encode
from studytide.session import checkpoint
from studytide.sources.schemas import (
    INGESTED_STUDENTS,
    LABELLED_WEEKS,
    VLE_ENROLMENTS,
    conform_to_schema,
)

N_COHORTS = 4
# Mappings from VLE codes to platform values.
GENDERS = ("M", "F")
AGES = {"0-35": 25, "35-55": 45, "55<=": 60}
DEFAULT_AGE = 28
OUTCOMES = {
    "Withdrawn": DROPPED_OUT,
    "Fail": DROPPED_OUT,
    "Pass": "graduated",
    "Distinction": "graduated",
}
# The VLE has no entry grade, so impute it as this value minus previous attempts, clipped to 8..20.
FIRST_ATTEMPT_GRADE = 14
# Day offsets are relative to this Monday; negative offsets map to the first week.
COURSE_START = date(2020, 2, 3)
PASS_MARK = 40
# Conversion factors from clicks to platform measures, and the weekly caps.
CLICKS_PER_MINUTE = 2
CLICKS_PER_VIDEO = 20
MAX_LOGINS, MAX_MINUTES, MAX_VIDEOS = 15, 600, 20

# Scores are free text and may exceed the stored precision, so sum them in fixed point with nine decimals.
_MARK_SCALE = 10**9


def first_enrolments(enrolments: DataFrame) -> DataFrame:
    """Return each student's first enrolment with its derived status and dropout label."""
    valid_enrolments = conform_to_schema(enrolments, VLE_ENROLMENTS).filter(
        F.col("id_student").isNotNull()
    )
    status = recode("final_result", OUTCOMES, "enrolled")
    deduplicated = first_per_key(
        valid_enrolments, ["id_student"], ["row_no"]
    ).withColumnRenamed("id_student", "student_id")
    return deduplicated.withColumns(
        {"status": status, LABEL: (status == DROPPED_OUT).cast("int")}
    )


def vle_students(enrolments: DataFrame) -> DataFrame:
    """Build one row per student, assigning sorted course presentations round-robin to four cohorts."""
    students = ordinal_encode(
        checkpoint(first_enrolments(enrolments)), "code_presentation", "run_rank"
    ).rows
    columns = {
        "cohort_id": zero_if_null("run_rank") % N_COHORTS + 1,
        "gender": F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise(
            "Other"
        ),
        "age": recode("age_band", AGES, DEFAULT_AGE),
        "scholarship": F.lit(False),
        "has_job": F.col("disability").eqNullSafe("Y"),
        "entry_grade": clip(
            FIRST_ATTEMPT_GRADE - zero_if_null("num_of_prev_attempts").cast("double"),
            8,
            20,
        ),
        "email": F.concat(F.lit("vle_"), "student_id", F.lit("@example.org")),
    }
    return conform_to_schema(students.withColumns(columns), INGESTED_STUDENTS)


def _week_offset_days() -> Column:
    """Return the days from course start to the Monday of ``day_offset``'s week, or 0 if the offset is invalid."""
    weeks = F.greatest(F.floor(parse_number("day_offset") / 7), F.lit(0))
    return zero_if_null(F.try_multiply(weeks, F.lit(7)).try_cast("int")).alias("days")


def vle_weekly(
    activity: DataFrame,
    enrolments: DataFrame,
    assessments: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Build one labelled row per student-week with clicks. Scores are assigned to the assessment's due week."""
    student_id = F.col("id_student").alias("student_id")
    weekly_clicks = (
        activity.filter(F.col("id_student").isNotNull())
        .groupBy(student_id, _week_offset_days())
        .agg(
            F.count("sum_click").alias("visits"),
            zero_if_null(F.sum("sum_click")).alias("clicks"),
        )
    )
    due_week_lookup = Lookup(
        assessments.select("id_assessment", _week_offset_days()), ["id_assessment"]
    )
    scores = submissions.select(
        "id_assessment", student_id, zero_if_null(parse_number("score")).alias("mark")
    )
    weekly_scores = (
        due_week_lookup.join(scores, "left")
        .groupBy("student_id", zero_if_null("days").alias("days"))
        .agg(
            F.count("*").alias("quiz_attempts"),
            round_ratio(F.count_if(F.col("mark") >= PASS_MARK), F.count("*"), 4).alias(
                "quiz_pass_rate"
            ),
            (F.avg(F.rint(F.col("mark") * _MARK_SCALE)) / _MARK_SCALE).alias(
                "avg_score"
            ),
        )
    )
    labels = first_enrolments(enrolments).select("student_id", LABEL)
    columns = {
        "week_start": F.date_add(F.lit(COURSE_START), "days"),
        "login_count": F.least("visits", F.lit(MAX_LOGINS)),
        "total_time_min": clip(F.col("clicks") / CLICKS_PER_MINUTE, 0, MAX_MINUTES),
        "videos_watched": F.rint(
            clip(F.col("clicks") / CLICKS_PER_VIDEO, 0, MAX_VIDEOS)
        ),
        **dict.fromkeys(
            ("forum_posts", "assignments_on_time", "assignments_late"), F.lit(0)
        ),
        LABEL: zero_if_null(LABEL),
    }
    joined = weekly_clicks.join(weekly_scores, ["student_id", "days"], "left").join(
        labels, "student_id", "left"
    )
    return conform_to_schema(joined.withColumns(columns), LABELLED_WEEKS)
