"""Dashboard queries for students, tutors and administrators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.jobs.serving import publish_dashboard
from studytide.models.profiles import engagement_profiles
from studytide.operators import cohorts, dashboards, listings
from studytide.plans.profiles import recommendation_cards
from studytide.session import create_scratch_folder
from studytide.sources.dataset import Dataset


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    dataset = Dataset(spark, data_dir)
    return [dataset[name] for name in names]


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table of all students with their latest risk, open alerts and profile."""
    students = publish_dashboard(Dataset(spark, data_dir), create_scratch_folder(spark))
    risk_columns = ["dropout_prob", "risk_label", "open_alerts"]
    return students.select(
        "student_id", "cohort_id", "status", *risk_columns, "cluster_id", "cluster_name"
    )


def student_progress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement score, colour band and chart values for each student-week."""
    return dashboards.progress_series(*_load_tables(spark, data_dir, "weekly_features"))


def student_directory_pages(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "enrolled",
    risk_label: str | None = "medium",
) -> DataFrame:
    """Paginate students filtered by status and current risk level, including the total count."""
    students, predictions = _load_tables(spark, data_dir, "students", "predictions")
    display_columns = [
        "cohort_id",
        "first_name",
        "last_name",
        "email",
        "dropout_prob",
        "predicted_at",
        "model_version",
    ]
    listing = listings.list_students(
        students, predictions, status=status, risk_label=risk_label
    )
    return (
        listing.select("student_id", *display_columns)
        .pages()
        .select("student_id", "position", "page", "total", *display_columns)
    )


def student_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student records with the latest prediction and last twelve recorded weeks as nested columns."""
    records = dashboards.detail_records(
        *_load_tables(spark, data_dir, "students", "predictions", "weekly_features")
    )
    student_columns = ["student_id", "cohort_id", "email", "status", "dropout_date"]
    return records.select(*student_columns, "latest_risk", "weekly_trend")


def student_profile_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's profile card: cohort, current risk, and latest engagement with its colour band."""
    inputs = _load_tables(
        spark, data_dir, "students", "cohorts", "predictions", "weekly_features"
    )
    return dashboards.profile_cards(*inputs)


def student_home_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's home page data: profile card, behaviour profile and recommended habits."""
    return dashboards.home_pages(
        student_profile_cards(spark, data_dir), recommendation_cards(spark, data_dir)
    )


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of students across the four profiles, per cohort and platform-wide."""
    students, weekly = _load_tables(spark, data_dir, "students", "weekly_features")
    return dashboards.profile_shares(students, engagement_profiles(weekly))


def prediction_history_page(
    spark: SparkSession,
    data_dir: str,
    risk_label: str | None = "critical",
    limit: int = 100,
    offset: int = 20,
) -> DataFrame:
    """Return one page of predictions filtered by risk level, newest first, with the total match count."""
    listing = listings.list_predictions(
        *_load_tables(spark, data_dir, "predictions"), risk_label=risk_label
    )
    display_columns = ["student_id", "model_version", "dropout_prob", "predicted_at"]
    return listing.page(limit, offset).select(
        "prediction_id", "position", "total", *display_columns
    )


def open_alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate open alerts, newest first, including the total count."""
    listing = listings.list_alerts(
        *_load_tables(spark, data_dir, "alerts"), resolved=False
    )
    display_columns = [
        "student_id",
        "alert_type",
        "severity",
        "message",
        "triggered_at",
    ]
    return listing.pages().select(
        "alert_id", "position", "page", "total", *display_columns
    )


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's student counts, dropout rate, mean activity and current risk distribution."""
    cohorts_df, *other_tables = _load_tables(
        spark, data_dir, "cohorts", "students", "weekly_features", "predictions"
    )
    return cohorts.cohort_statistics(
        cohorts_df.select("cohort_id", "name", "program", "start_date", "capacity"),
        *other_tables
    )


def cohort_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cohorts with their dates, student counts and dropout rate, ordered by start date descending."""
    cohort_counts = cohorts.student_counts(
        *_load_tables(spark, data_dir, "cohorts", "students")
    )
    return cohort_counts.orderBy(F.desc_nulls_first("start_date"), "cohort_id")


def cohort_student_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded student-weeks per cohort, with the share from students who dropped out."""
    inputs = _load_tables(spark, data_dir, "cohorts", "students", "weekly_features")
    return cohorts.student_week_counts(*inputs).selectExpr(
        "cohort_id",
        "total_students AS student_weeks",
        "active_students AS active_weeks",
        "dropout_count AS dropout_weeks",
        "dropout_rate AS dropout_share",
    )


def cohort_recent_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's engagement and median risk for its latest sixteen recorded weeks."""
    return cohorts.recent_engagement(
        *_load_tables(spark, data_dir, "weekly_features", "students")
    )


def dropout_by_cohort_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cohort names by dropout percentage."""
    return cohorts.dropout_by_name(
        *_load_tables(spark, data_dir, "students", "cohorts")
    )


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of admin KPIs: student counts, dropout rate, engagement, open alerts and risk levels."""
    inputs = _load_tables(
        spark, data_dir, "students", "weekly_features", "predictions", "alerts"
    )
    return dashboards.platform_summary(*inputs)


def top_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk students per cohort and platform-wide."""
    return dashboards.most_at_risk(
        *_load_tables(spark, data_dir, "students", "predictions", "cohorts")
    )


def engagement_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight weeks of engagement for the forty highest-risk students per cohort and platform-wide."""
    return dashboards.heatmap(
        *_load_tables(
            spark, data_dir, "students", "predictions", "weekly_features", "cohorts"
        )
    )
