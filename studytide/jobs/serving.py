"""Serving layer for dashboards and the student portal: precomputed tables and personalised recommendations."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.functions.engagement import engagement_score
from studytide.models.profiles import (
    ProfileModel,
    behaviour_means,
    engagement_profiles,
    profiles_by_group,
    load_cluster_assignments,
)
from studytide.operators.cohorts import with_cohort
from studytide.operators.dashboards import student_overview
from studytide.operators.listings import list_alerts, apply_filters
from studytide.operators.predictions import latest_predictions
from studytide.operators.recommendations import recommend
from studytide.session import checkpoint
from studytide.sources.reports import read_report_table, write_report
from studytide.sources.warehouse import TableSource

log = logging.getLogger(__name__)

_HABIT_FIELDS = (
    *("rank", "action_type", "title", "description"),
    *("current_value", "target_value", "correlation", "unit", "expected_improvement"),
)


def publish_dashboard(tables: TableSource, output_dir: str) -> DataFrame:
    """Publish the dashboard tables and return the ``students`` table.

    Writes ``students`` (with profile and risk), ``weekly`` (with engagement), ``latest_predictions``,
    ``open_alerts`` (newest first) and ``cohorts`` together, so no dashboard mixes data from two runs.
    """
    weekly = tables["weekly_features"]
    predictions = latest_predictions(tables["predictions"])
    alerts = list_alerts(tables["alerts"], resolved=False)
    dashboard_tables = {
        "students": student_overview(
            tables["students"], predictions, alerts.rows, engagement_profiles(weekly)
        ),
        "weekly": weekly.withColumn("engagement_score", engagement_score()),
        "latest_predictions": predictions,
        "open_alerts": alerts.rows.orderBy(*alerts.order),
        "cohorts": tables["cohorts"],
    }
    spark = weekly.sparkSession
    dashboard_dir = f"{output_dir}/dashboard"
    write_report(
        spark, dashboard_dir, {"tables": list(dashboard_tables)}, dashboard_tables
    )
    return read_report_table(spark, dashboard_dir, "students")


def recommend_by_profile(
    features: DataFrame, student_id: int | None = None
) -> DataFrame:
    """Recommend habits for one or all students, based on peers in the same behaviour cluster.

    Reuses existing cluster assignments if present. Returns no rows for an unknown student.
    """
    if "cluster_id" not in features.columns:
        features = features.drop("cluster_name").join(
            engagement_profiles(features), "student_id"
        )
    passthrough_cols = ["cluster_name"] if "cluster_name" in features.columns else []
    return apply_filters(
        recommend(features, ["cluster_id"], carry=passthrough_cols),
        student_id=student_id,
    )


def recommend_within_cohorts(weekly: DataFrame, students: DataFrame) -> DataFrame:
    """Recommend habits for every student based on similar classmates, clustering each cohort separately."""
    profiles = profiles_by_group(with_cohort(weekly, students), ["cohort_id"])
    clustered = weekly.drop("cohort_id", "cluster_id", "cluster_name").join(
        profiles, "student_id"
    )
    return recommend(clustered, ["cohort_id", "cluster_id"], carry=["cluster_name"])


def get_recommendations(
    tables: TableSource, *, cohort_id: int | None = None, student_id: int | None = None
) -> DataFrame:
    """Return recommendations for one cohort or one student, using only that cohort's data.

    ``outcome`` is ``no_cohort_data`` if the cohort is missing or has no weekly rows, ``not_computable``
    if the student has no weekly rows or too few distinct peers, and ``ok`` otherwise. Returns no rows
    for an unknown student.
    """
    if (cohort_id is None) == (student_id is None):
        raise ValueError("A request names either a cohort or a student.")
    students = tables["students"].select("student_id", "cohort_id")
    requested_students = apply_filters(
        students, cohort_id=cohort_id, student_id=student_id
    )
    if student_id is not None:
        if student := requested_students.first():
            cohort_id = student.cohort_id
        else:
            log.warning("There is no student %d.", student_id)

    members = students.filter(F.col("cohort_id") == F.lit(cohort_id).cast("bigint"))
    weekly = checkpoint(
        tables["weekly_features"].join(members, "student_id", "left_semi")
    )
    habits = F.sort_array(F.collect_list(F.struct(*_HABIT_FIELDS))).alias("habits")
    recs = (
        recommend_within_cohorts(weekly, members)
        .groupBy("student_id", "cluster_id", "cluster_name")
        .agg(habits)
    )
    failure_outcome = "no_cohort_data" if weekly.isEmpty() else "not_computable"
    return requested_students.join(recs, "student_id", "left").select(
        "student_id",
        "cohort_id",
        F.when(F.col("habits").isNull(), failure_outcome)
        .otherwise("ok")
        .alias("outcome"),
        "cluster_id",
        "cluster_name",
        F.coalesce("habits", F.array()).alias("recommendations"),
    )


def assign_profiles(
    new_weeks: DataFrame, model_dir: str, students: DataFrame | None = None
) -> DataFrame:
    """Assign students to saved profiles using only ``new_weeks``, alongside their training-time assignment.

    Returns one row per student in the training data or ``new_weeks``, optionally filtered to ``students``.
    The model is not refitted, so each student's result is independent of other students' activity.
    """
    spark = new_weeks.sparkSession
    model, baseline = ProfileModel.load(spark, model_dir), load_cluster_assignments(
        spark, model_dir
    )
    if students is not None:
        new_weeks, baseline = (
            df.join(students, "student_id", "left_semi") for df in (new_weeks, baseline)
        )
    new_weeks = checkpoint(new_weeks)
    week_counts = new_weeks.groupBy("student_id").agg(F.count("*").alias("n_new_weeks"))
    assigned = week_counts.join(
        model.place(behaviour_means(new_weeks, list(model.scaling.features))),
        "student_id",
    )
    joined = assigned.join(
        baseline.selectExpr("student_id", "cluster_id AS trained_cluster_id"),
        "student_id",
        "full",
    )
    output_cols = [
        "student_id",
        "n_new_weeks",
        "trained_cluster_id",
        "cluster_id",
        "cluster_name",
        "distance",
    ]
    return joined.fillna({"n_new_weeks": 0}).select(*output_cols)
