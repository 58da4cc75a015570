"""Streaming pipelines that process all available input files and then stop.

``max_files`` limits the number of files per micro-batch and does not affect the results.
"""

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import CORE_MEASURES, STUDENT_WEEK, TRENDS
from studytide.functions.dates import utc_monday
from studytide.plans.risk import ALERT_COLUMNS
from studytide.session import create_scratch_folder
from studytide.sources.dataset import Dataset
from studytide.sources.schemas import INPUT_TABLES, WEEKLY_MEASURES
from studytide.sources.warehouse import Warehouse
from studytide.streaming.base import read_parquet_stream
from studytide.streaming.events import (
    CohortEngagement,
    EventIngest,
    WeeklyMeasures,
    WeeklyTrends,
)
from studytide.streaming.risk import LatestRisk, RiskAlerts


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, max_files: int | None
) -> DataFrame:
    return read_parquet_stream(
        spark, f"{data_dir}/{table}.parquet", INPUT_TABLES[table], max_files
    )


def stream_ingest_events(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Ingest the event stream and return the validated, deduplicated events."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    job = EventIngest(warehouse, create_scratch_folder(spark), Dataset(spark, data_dir))
    job.catch_up(_read_table_stream(spark, data_dir, "lms_events", max_files))
    event_columns = ["event_id", "student_id", "module_id", "event_type"]
    week_start = utc_monday("event_ts").alias("week_start")
    return warehouse["lms_events"].select(
        *event_columns, "event_ts", week_start, "duration_sec", "score"
    )


def stream_weekly_features(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Incrementally update the nine measures per student-week, including arbitrarily late events."""
    job = WeeklyMeasures(spark, create_scratch_folder(spark))
    job.catch_up(_read_table_stream(spark, data_dir, "lms_events", max_files))
    return job.table.read().select(*WEEKLY_MEASURES)


def stream_weekly_trends(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Incrementally update rolling means and deltas; a late event also updates subsequent weeks."""
    job = WeeklyTrends(spark, create_scratch_folder(spark))
    job.catch_up(_read_table_stream(spark, data_dir, "lms_events", max_files))
    return job.table.read().select(*STUDENT_WEEK, *CORE_MEASURES, *TRENDS)


def stream_cohort_engagement(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Incrementally update each cohort's weekly active student count and mean activity per active student."""
    job = CohortEngagement(
        spark, create_scratch_folder(spark), Dataset(spark, data_dir)
    )
    job.catch_up(_read_table_stream(spark, data_dir, "lms_events", max_files))
    return job.table.read().select(
        "cohort_id", "week_start", "active_students", "avg_logins", "avg_time_min"
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Create exactly one alert for each high or critical prediction in the stream."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    RiskAlerts(warehouse, create_scratch_folder(spark)).catch_up(
        _read_table_stream(spark, data_dir, "predictions", max_files)
    )
    return warehouse["alerts"].select(*ALERT_COLUMNS)


def stream_latest_risk(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Incrementally update each student's latest risk, handling out-of-order predictions."""
    job = LatestRisk(spark, create_scratch_folder(spark))
    job.catch_up(_read_table_stream(spark, data_dir, "predictions", max_files))
    return job.table.read()
