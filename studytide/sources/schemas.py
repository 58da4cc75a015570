"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import LABEL, MEASURES, TRENDS
from studytide.functions.dates import parse_date

Schema = Mapping[str, str]

# Learning platform tables.
COHORTS = {
    "cohort_id": "bigint",
    "name": "string",
    "start_date": "date",
    "end_date": "date",
    "program": "string",
    "capacity": "int",
}
MODULES = {
    "module_id": "bigint",
    "cohort_id": "bigint",
    "name": "string",
    "subject": "string",
    "credits": "smallint",
    "difficulty": "smallint",
}
STUDENTS = {
    "student_id": "bigint",
    "cohort_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "age": "smallint",
    "gender": "string",
    "has_job": "boolean",
    "scholarship": "boolean",
    "distance_km": "decimal(7,2)",
    "entry_grade": "decimal(4,2)",
    "enrollment_date": "date",
    "status": "string",
    "dropout_date": "date",
}
EVENTS = {
    "event_id": "bigint",
    "student_id": "bigint",
    "module_id": "bigint",
    "event_type": "string",
    "event_ts": "timestamp",
    "duration_sec": "int",
    "score": "decimal(5,2)",
    "attempt_number": "smallint",
    "metadata": "string",
    "created_at": "timestamp",
}
WEEKLY_HISTORY = {
    "id": "bigint",
    "student_id": "bigint",
    "week_start": "date",
    **dict.fromkeys(MEASURES, "int"),
    "dropout_risk_score": "decimal(5,4)",
} | {
    "total_time_min": "decimal(8,2)",
    "quiz_pass_rate": "decimal(5,4)",
    "avg_score": "decimal(5,2)",
}
PREDICTIONS = {
    "prediction_id": "bigint",
    "student_id": "bigint",
    "model_version": "string",
    "predicted_at": "timestamp",
    "dropout_prob": "decimal(5,4)",
    "risk_label": "string",
    "features_snapshot": "string",
}
ALERTS = {
    "alert_id": "bigint",
    "student_id": "bigint",
    "alert_type": "string",
    "severity": "string",
    "message": "string",
    "triggered_at": "timestamp",
    "resolved_at": "timestamp",
    "resolved_by": "string",
}

# Degree records: one row per student, covering their first year.
_SEMESTER = {
    "grade": "decimal(6,4)",
    "approved": "int",
    "enrolled": "int",
    "evaluations": "int",
}
DEGREE_RECORDS = {
    "record_no": "bigint",
    "gender": "int",
    "age_at_enrollment": "int",
    "admission_grade": "decimal(4,1)",
    "scholarship_holder": "int",
    "daytime_attendance": "int",
    "course": "int",
    **{
        f"sem{semester}_{name}": dtype
        for semester in (1, 2)
        for name, dtype in _SEMESTER.items()
    },
    "debtor": "int",
    "fees_up_to_date": "int",
    "international": "int",
    "target": "string",
}

# Virtual learning environment (VLE) tables from a distance-learning site.
_COURSE_RUN = {"code_module": "string", "code_presentation": "string"}
VLE_ENROLMENTS = {
    "row_no": "bigint",
    "id_student": "bigint",
    **_COURSE_RUN,
    "gender": "string",
    "age_band": "string",
    "highest_education": "string",
    "imd_band": "string",
    "num_of_prev_attempts": "int",
    "studied_credits": "int",
    "disability": "string",
    "final_result": "string",
}
VLE_ACTIVITY = {
    "id_student": "bigint",
    **_COURSE_RUN,
    "id_site": "bigint",
    "day_offset": "string",
    "sum_click": "int",
}
VLE_ASSESSMENTS = {
    "id_assessment": "bigint",
    **_COURSE_RUN,
    "assessment_type": "string",
    "day_offset": "string",
}
VLE_SUBMISSIONS = {
    "id_assessment": "bigint",
    "id_student": "bigint",
    "day_submitted": "int",
    "score": "string",
}

INPUT_TABLES = {
    "cohorts": COHORTS,
    "modules": MODULES,
    "students": STUDENTS | {"enrollment_date": "string"},
    "lms_events": EVENTS,
    "weekly_features": WEEKLY_HISTORY,
    "predictions": PREDICTIONS,
    "alerts": ALERTS,
    "degree_records": DEGREE_RECORDS,
    "vle_enrolments": VLE_ENROLMENTS,
    "vle_activity": VLE_ACTIVITY,
    "vle_assessments": VLE_ASSESSMENTS,
    "vle_submissions": VLE_SUBMISSIONS,
}

# Mappings from the CSV headers used by external sources to schema column names.
CSV_HEADERS = {
    "degree_records": {
        "Gender": "gender",
        "Age at enrollment": "age_at_enrollment",
        "Admission grade": "admission_grade",
        "Scholarship holder": "scholarship_holder",
        "Daytime/evening attendance": "daytime_attendance",
        "Course": "course",
        "Curricular units 1st sem (grade)": "sem1_grade",
        "Curricular units 1st sem (approved)": "sem1_approved",
        "Curricular units 1st sem (enrolled)": "sem1_enrolled",
        "Curricular units 1st sem (evaluations)": "sem1_evaluations",
        "Curricular units 2nd sem (grade)": "sem2_grade",
        "Curricular units 2nd sem (approved)": "sem2_approved",
        "Curricular units 2nd sem (enrolled)": "sem2_enrolled",
        "Curricular units 2nd sem (evaluations)": "sem2_evaluations",
        "Debtor": "debtor",
        "Tuition fees up to date": "fees_up_to_date",
        "International": "international",
        "Target": "target",
    },
    "vle_activity": {"date": "day_offset"},
    "vle_assessments": {"date": "day_offset"},
}
# Columns that preserve source row order. If a CSV lacks the column, rows are numbered in file order.
POSITION_COLUMNS = {"degree_records": "record_no", "vle_enrolments": "row_no"}

# Output schemas. Measures use wider types than the history because a shared account can overflow decimal(8,2).
MEASURE_TYPES = {
    name: "bigint" if WEEKLY_HISTORY[name] == "int" else "double" for name in MEASURES
}
WEEKLY_MEASURES = {"student_id": "bigint", "week_start": "date", **MEASURE_TYPES}
WEEKLY = WEEKLY_HISTORY | MEASURE_TYPES
STORED_PREDICTIONS = PREDICTIONS | {"scored_week": "date"}
STORED_ALERTS = ALERTS | {"prediction_id": "bigint"}
LABELLED_WEEKS = WEEKLY_MEASURES | {LABEL: "int"}
FEATURE_STORE = {
    **WEEKLY_MEASURES,
    **dict.fromkeys(TRENDS, "double"),
    "cohort_id": "bigint",
    "entry_grade": "double",
    "has_job": "int",
    "scholarship": "int",
    "distance_km": "double",
    "age": "int",
    "gender_enc": "int",
    LABEL: "int",
}
INGESTED_STUDENTS = {
    "student_id": "bigint",
    "cohort_id": "bigint",
    "gender": "string",
    "age": "int",
    "scholarship": "boolean",
    "has_job": "boolean",
    "entry_grade": "double",
    "status": "string",
    LABEL: "int",
    "email": "string",
}
FORECASTS = {
    "cohort_id": "bigint",
    "metric": "string",
    "ds": "date",
    "cohort_name": "string",
    "is_future": "boolean",
    "y": "double",
    "yhat": "double",
    "yhat_lower": "double",
    "yhat_upper": "double",
    "run_no": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema`` exactly.

    Missing columns and invalid date strings become null.
    """
    source_types = dict(df.dtypes)

    def conform_column(name: str, dtype: str) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        if (source_types.get(name), dtype) == ("string", "date"):
            return parse_date(name).alias(name)
        return F.expr(
            f"CAST({f'`{name}`' if name in source_types else 'NULL'} AS {dtype}) AS `{name}`"
        )

    if list(source_types.items()) == list(schema.items()):
        return df
    return df.select(*(conform_column(name, dtype) for name, dtype in schema.items()))
