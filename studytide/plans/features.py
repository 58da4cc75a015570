"""Weekly measures and model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import STUDENT_WEEK, TRENDS
from studytide.jobs.features import build_features, upsert_weekly, refresh_weekly
from studytide.operators import features, usage
from studytide.operators.weekly import expand_to_events
from studytide.session import create_scratch_folder
from studytide.sources.dataset import Dataset
from studytide.sources.schemas import WEEKLY_MEASURES
from studytide.sources.warehouse import create_scratch_warehouse


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw events into one row per student-week with measures, trends, attributes and label."""
    dataset = Dataset(spark, data_dir)
    return build_features(
        dataset,
        create_scratch_folder(spark),
        warehouse=create_scratch_warehouse(spark, dataset),
    ).store.read()


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-row trailing means and row-to-row deltas for each stored student-week."""
    return features.with_trends(Dataset(spark, data_dir)["weekly_features"]).select(
        *STUDENT_WEEK, *TRENDS
    )


def weekly_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored student-week with student attributes (or their defaults) and the dropout label."""
    dataset = Dataset(spark, data_dir)
    weekly = dataset["weekly_features"].select(*STUDENT_WEEK)
    students = dataset["students"]
    has_dropout_dates = features.has_dropout_dates(weekly, students)
    return features.with_student_attributes(weekly, students, by_date=has_dropout_dates)


def refresh_recent_weeks(
    spark: SparkSession, data_dir: str, weeks_back: int = 4
) -> DataFrame:
    """Rebuild the weekly table from events in the latest week and the ``weeks_back`` weeks before it."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset)
    refresh_weekly(dataset["lms_events"], warehouse, weeks_back)
    return warehouse["weekly_features"].select(*WEEKLY_MEASURES)


def upsert_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert event aggregates into the weekly table, updating provisional weeks and keeping older ones."""
    dataset = Dataset(spark, data_dir)
    merged = upsert_weekly(
        dataset["lms_events"],
        dataset["students"],
        create_scratch_warehouse(spark, dataset, "weekly_features"),
    )
    return merged.select(
        *WEEKLY_MEASURES, F.col("dropout_risk_score").cast("double"), "merge_action"
    )


def expand_weekly_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the stored weekly totals into synthetic events for tools that only read events."""
    return expand_to_events(Dataset(spark, data_dir)["weekly_features"])


def feature_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weekly table's size, coverage and label prevalence in one row for checks before training."""
    dataset = Dataset(spark, data_dir)
    return features.summarise_labels(
        features.with_dropout_label(dataset["weekly_features"], dataset["students"])
    )


def latest_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's latest features, both as columns and as the JSON stored with a prediction."""
    dataset = Dataset(spark, data_dir)
    return features.latest_snapshots(dataset["weekly_features"], dataset["students"])


def last_known_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's last non-null value of every measure and their last known risk level."""
    return features.last_known_measures(Dataset(spark, data_dir)["weekly_features"])


def active_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct student counts from the event log."""
    return usage.active_students(Dataset(spark, data_dir)["lms_events"])


def event_payload_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, student counts and mean latency per device and client app from JSON payloads."""
    return usage.payload_usage(Dataset(spark, data_dir)["lms_events"])
