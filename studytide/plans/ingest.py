"""Plans for external source ingestion and CSV import and export."""

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import LABEL, STUDENT_WEEK
from studytide.jobs.features import build_features
from studytide.jobs.full_runs import run_source
from studytide.jobs.ingest import STUDENTS, WEEKS, ingest_degree, ingest_vle
from studytide.jobs.project import Project
from studytide.models.training import Search
from studytide.session import create_scratch_folder
from studytide.sources import schemas
from studytide.sources.csv_files import read_csv, write_csv
from studytide.sources.dataset import Dataset


def ingest_degree_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map degree records to the platform's student schema, assigning new IDs, cohorts and dropout labels."""
    return ingest_degree(
        Dataset(spark, data_dir), create_scratch_folder(spark), (STUDENTS,)
    ).read_students()


def ingest_degree_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each degree record into two labelled weekly snapshots, one per semester."""
    return ingest_degree(
        Dataset(spark, data_dir), create_scratch_folder(spark), (WEEKS,)
    ).read_weeks()


def ingest_vle_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one student record per virtual learning environment (VLE) learner, using their first enrolment."""
    return ingest_vle(
        Dataset(spark, data_dir), create_scratch_folder(spark), (STUDENTS,)
    ).read_students()


def ingest_vle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate VLE clicks and assessment scores into labelled weekly rows."""
    return ingest_vle(
        Dataset(spark, data_dir), create_scratch_folder(spark), (WEEKS,)
    ).read_weeks()


def build_features_from_degree_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from degree records, using the schema shared by all sources."""
    return build_features(
        Dataset(spark, data_dir), create_scratch_folder(spark), "degree"
    ).store.read()


def build_features_from_vle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from VLE data, using the schema shared by all sources."""
    return build_features(
        Dataset(spark, data_dir), create_scratch_folder(spark), "vle"
    ).store.read()


def full_run_degree_source(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Run the full pipeline on degree records and return each student's latest score and profile."""
    project = Project(spark, create_scratch_folder(spark), "degree")
    run_source(project, data_dir, "degree", search=search)
    results = project.published("scores").join(
        project.published("profiles"), "student_id"
    )
    return results.select(
        *STUDENT_WEEK, LABEL, "dropout_prob", "threshold", "risk_label", "cluster_name"
    )


def students_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write students to CSV and read them back with a schema; text is preserved and invalid dates become null."""
    csv_path = f"{create_scratch_folder(spark)}/students.csv"
    write_csv(Dataset(spark, data_dir)["students"], csv_path)
    return read_csv(spark, csv_path, schemas.STUDENTS)
