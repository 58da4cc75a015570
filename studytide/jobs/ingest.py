"""Ingest external sources into student and weekly files that follow the platform schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import LABEL
from studytide.errors import MissingInputError
from studytide.operators.degree import degree_snapshots, degree_students, number_records
from studytide.operators.vle import vle_students, vle_weekly
from studytide.session import run_concurrently, create_small_df
from studytide.sources.csv_files import read_csv, write_csv
from studytide.sources.dataset import Dataset
from studytide.sources.schemas import (
    INGESTED_STUDENTS,
    INPUT_TABLES,
    LABELLED_WEEKS,
    to_ddl,
)
from studytide.sources.table import Table
from studytide.sources.versions import get_current_path

log = logging.getLogger(__name__)

VLE_TABLES = ("vle_activity", "vle_enrolments", "vle_assessments", "vle_submissions")
STUDENTS, WEEKS = "students", "weeks"


@dataclass(frozen=True)
class IngestedFiles:
    """Reader and writer for a source's ingested students (CSV) and weekly rows (CSV or Parquet)."""

    spark: SparkSession
    students_path: str
    weeks_path: str

    def exist(self) -> bool:
        return all(
            get_current_path(self.spark, path)
            for path in (self.students_path, self.weeks_path)
        )

    def read_students(self) -> DataFrame:
        return read_csv(self.spark, self.students_path, INGESTED_STUDENTS)

    def read_weeks(self) -> DataFrame:
        if self.weeks_path.endswith(".csv"):
            return read_csv(self.spark, self.weeks_path, LABELLED_WEEKS)
        return Table(self.spark, self.weeks_path, LABELLED_WEEKS).read()

    def write_students(self, students: DataFrame) -> None:
        collect_stats = students.agg(F.count("*"), F.avg(LABEL)).first
        (n_students, dropout_rate), _ = run_concurrently(
            self.spark, collect_stats, lambda: write_csv(students, self.students_path)
        )
        log.info(
            "Ingested %d students, of whom %.1f%% dropped out.",
            n_students,
            100 * (dropout_rate or 0),
        )

    def write_weeks(self, weekly_df: DataFrame) -> None:
        if self.weeks_path.endswith(".csv"):
            write_csv(weekly_df, self.weeks_path)
        else:
            Table(self.spark, self.weeks_path, LABELLED_WEEKS).replace(weekly_df)


def degree_files(spark: SparkSession, folder: str) -> IngestedFiles:
    """Return the ingested degree register files in ``folder``."""
    return IngestedFiles(
        spark, f"{folder}/degree_students.csv", f"{folder}/degree_snapshots.csv"
    )


def vle_files(spark: SparkSession, folder: str) -> IngestedFiles:
    """Return the ingested virtual learning environment (VLE) files in ``folder``."""
    return IngestedFiles(spark, f"{folder}/vle_students.csv", f"{folder}/vle_weekly")


def ingest_degree(
    source: Dataset, output_dir: str, parts: tuple = (STUDENTS, WEEKS)
) -> IngestedFiles:
    """Ingest degree register students and semester snapshots. ``parts`` selects which outputs to write."""
    output_files = degree_files(source.spark, output_dir)
    records = number_records(source["degree_records"])
    write_tasks = {
        STUDENTS: lambda: output_files.write_students(degree_students(records)),
        WEEKS: lambda: output_files.write_weeks(degree_snapshots(records)),
    }
    run_concurrently(source.spark, *(write_tasks[part] for part in parts))
    return output_files


def ingest_vle(
    source: Dataset, output_dir: str, parts: tuple = (STUDENTS, WEEKS)
) -> IngestedFiles:
    """Ingest VLE students and weekly rows. ``parts`` selects which outputs to write.

    A missing table is treated as empty so that the remaining tables can still be ingested.
    """
    spark = source.spark
    missing_tables = [name for name in VLE_TABLES if name not in source]
    if len(missing_tables) == len(VLE_TABLES):
        raise MissingInputError(
            f"{source.folder} holds none of {', '.join(VLE_TABLES)}."
        )
    for name in missing_tables:
        log.warning("%s holds no %s; the table is skipped.", source.folder, name)
    activity, enrolments, assessments, submissions = (
        (
            create_small_df(spark, [], to_ddl(INPUT_TABLES[name]))
            if name in missing_tables
            else source[name]
        )
        for name in VLE_TABLES
    )
    output_files = vle_files(spark, output_dir)
    write_tasks = {
        STUDENTS: lambda: output_files.write_students(vle_students(enrolments)),
        WEEKS: lambda: output_files.write_weeks(
            vle_weekly(activity, enrolments, assessments, submissions)
        ),
    }
    run_concurrently(spark, *(write_tasks[part] for part in parts))
    return output_files
