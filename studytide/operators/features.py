"""Build model features and labels from weekly measures."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studytide.columns import CORE_MEASURES, LABEL, MODEL_FEATURES, STUDENT_WEEK
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    zero_if_null,
    safe_divide,
    to_fixed_point,
)
from studytide.functions.risk import (
    dropped_out,
    drops_out_on_or_after,
    fixed_risk_level,
)
from studytide.functions.text import json_snapshot, recode
from studytide.operators.joins import Lookup
from studytide.operators.ordering import top_per_key
from studytide.sources.schemas import (
    FEATURE_STORE,
    MEASURE_TYPES,
    WEEKLY_MEASURES,
    conform_to_schema,
)

TREND_ROWS = 4
LOOKBACK_WEEKS = 6
# Defaults used when an attribute is null or the student record is missing.
ATTRIBUTE_DEFAULTS = {
    "cohort_id": 1,
    "entry_grade": 12.0,
    "has_job": 0,
    "scholarship": 0,
    "distance_km": 0.0,
    "age": 23,
}
GENDER_CODES = {"M": 0, "F": 1, "Other": 2}
UNKNOWN_GENDER = -1

_STUDENT_COLUMNS = {
    "student_id": "bigint",
    **{name: FEATURE_STORE[name] for name in ATTRIBUTE_DEFAULTS},
    "gender": "string",
    "status": "string",
    "dropout_date": "date",
}


def trend_window() -> WindowSpec:
    """Return the trailing window that a row's trends and deltas depend on."""
    return (
        Window.partitionBy("student_id")
        .orderBy("week_start")
        .rowsBetween(1 - TREND_ROWS, 0)
    )


def with_trends(weekly: DataFrame) -> DataFrame:
    """Add each core measure's four-row rolling mean and its delta from the previous row.

    Inactive weeks have no row and are not gap-filled. A student has at most one row per week, so
    window partition size is bounded by the number of weeks.
    """
    student_window = Window.partitionBy("student_id").orderBy("week_start")
    rolling_window = trend_window()
    scaled_cols = {name: F.col(f"_{name}") for name in CORE_MEASURES}
    trends = {
        f"{name}_trend4": F.avg(col).over(rolling_window) / FIXED_POINT_SCALE
        for name, col in scaled_cols.items()
    }
    deltas = {
        f"{name}_delta": (col - F.lag(col).over(student_window)) / FIXED_POINT_SCALE
        for name, col in scaled_cols.items()
    }
    fixed_point_exprs = {f"_{name}": to_fixed_point(name) for name in CORE_MEASURES}
    return (
        weekly.withColumns(fixed_point_exprs)
        .withColumns(trends | deltas)
        .drop(*fixed_point_exprs)
    )


def trends_for_week(weekly: DataFrame, week: date) -> DataFrame:
    """Compute ``with_trends`` for a single week without shuffling the full history.

    Most students have enough previous rows within the lookback period. Older rows are fetched only
    for those who do not.
    """
    week_start = F.col("week_start")
    is_target_week = F.col("week_start") == week
    lookback_start = week - timedelta(weeks=LOOKBACK_WEEKS)
    recent = weekly.filter(week_start.between(lookback_start, week))
    recent_counts = recent.groupBy("student_id").agg(
        F.bool_or(is_target_week).alias("wanted"), F.count("*").alias("n")
    )
    short_history_ids = Lookup(
        recent_counts.filter(f"wanted AND n < {TREND_ROWS}").select("student_id"),
        ["student_id"],
    )
    older = short_history_ids.join(
        weekly.filter(week_start < lookback_start), "left_semi"
    )
    return with_trends(recent.unionByName(older)).filter(is_target_week)


def has_dropout_dates(weekly: DataFrame, students: DataFrame) -> bool:
    """Return whether any student with a weekly row has a dropout date. Some sources record none."""
    if "dropout_date" not in students.columns:
        return False
    dropout_ids = students.filter(F.col("dropout_date").isNotNull()).select(
        "student_id"
    )
    return (
        not weekly.select("student_id")
        .join(dropout_ids, "student_id", "left_semi")
        .isEmpty()
    )


def with_student_attributes(
    weekly: DataFrame, students: DataFrame, *, by_date: bool = True
) -> DataFrame:
    """Add the student's cohort, attributes and dropout label to every weekly row.

    A row is labelled 1 if the student drops out in or after its week or, when ``by_date`` is false,
    at any time. An existing label column is preserved.
    """
    new_columns = {
        name: F.coalesce(name, F.lit(default))
        for name, default in ATTRIBUTE_DEFAULTS.items()
    }
    new_columns["gender_enc"] = recode("gender", GENDER_CODES, UNKNOWN_GENDER)
    if LABEL not in weekly.columns:
        new_columns[LABEL] = (
            drops_out_on_or_after("week_start") if by_date else dropped_out()
        ).cast("int")
    joined = weekly.join(
        conform_to_schema(students, _STUDENT_COLUMNS), "student_id", "left"
    )
    return joined.withColumns(new_columns).drop("gender", "status", "dropout_date")


def build_feature_rows(
    weekly: DataFrame, students: DataFrame, *, by_date: bool = True
) -> DataFrame:
    """Enrich weekly rows to match the feature store schema, using a single shuffle by student."""
    trends = with_trends(conform_to_schema(weekly, WEEKLY_MEASURES))
    return with_student_attributes(trends, students, by_date=by_date).select(
        *FEATURE_STORE
    )


def densify_week(features: DataFrame, students: DataFrame, week: date) -> DataFrame:
    """Return a feature row per student for ``week``, filling gaps with zero-activity rows and their trends."""
    existing = features.filter(F.col("week_start") == week).select(*FEATURE_STORE)
    missing_ids = students.select("student_id").join(
        existing, "student_id", "left_anti"
    )
    zero_measures = {
        name: F.lit(0)
        for name in MEASURE_TYPES
        if name not in ("quiz_pass_rate", "avg_score")
    }
    inactive = conform_to_schema(
        missing_ids.withColumns({"week_start": F.lit(week), **zero_measures}),
        WEEKLY_MEASURES,
    )
    history = (
        features.filter(F.col("week_start") < week)
        .join(missing_ids, "student_id")
        .select(*WEEKLY_MEASURES)
    )
    filled = build_feature_rows(
        history.unionByName(inactive),
        students,
        by_date=has_dropout_dates(features, students),
    )
    return existing.unionByName(filled.filter(F.col("week_start") == week))


def get_latest_rows(weekly: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows for each student."""
    return top_per_key(weekly, ["student_id"], [F.desc("week_start")], n, "_age").drop(
        "_age"
    )


def with_snapshot(features: DataFrame) -> DataFrame:
    """Add ``features_snapshot``: the model features as JSON, before any imputation or scaling."""
    return features.withColumn("features_snapshot", json_snapshot(MODEL_FEATURES))


def latest_snapshots(weekly: DataFrame, students: DataFrame) -> DataFrame:
    """Return each student's latest model features, as doubles and as a JSON snapshot."""
    latest_features = get_latest_rows(
        build_feature_rows(get_latest_rows(weekly, TREND_ROWS), students), 1
    )
    double_cols = (F.col(name).cast("double") for name in MODEL_FEATURES)
    return with_snapshot(latest_features).select(
        *STUDENT_WEEK, *double_cols, "features_snapshot"
    )


def last_known_measures(weekly: DataFrame) -> DataFrame:
    """Return each student's latest non-null value of every measure and the risk score, plus the risk level."""
    last_known = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("week_start")))
        .cast(dtype)
        .alias(name)
        for name, dtype in {**MEASURE_TYPES, "dropout_risk_score": "double"}.items()
    )
    per_student = weekly.groupBy("student_id").agg(
        F.max("week_start").alias("last_week"), *last_known
    )
    return per_student.withColumn("risk_level", fixed_risk_level("dropout_risk_score"))


def with_dropout_label(
    weekly: DataFrame, students: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each weekly row's keys, ``extra_cols``, label and the student's cohort (null if unknown)."""
    joined = weekly.select(*STUDENT_WEEK, *extra_cols).join(
        students, "student_id", "left"
    )
    return joined.select(
        *STUDENT_WEEK,
        *extra_cols,
        "cohort_id",
        drops_out_on_or_after("week_start").cast("int").alias(LABEL),
    )


def summarise_labels(labelled: DataFrame) -> DataFrame:
    """Summarise the size, coverage and label prevalence of labelled weekly rows in a single row."""
    return labelled.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_distinct("week_start").alias("n_weeks"),
        F.count_distinct("cohort_id").alias("n_cohorts"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        zero_if_null(F.sum(LABEL)).alias("n_positive"),
    ).withColumn("label_rate", safe_divide("n_positive", "n_rows"))
