"""Data quality plans that report violations of the platform's integrity constraints."""

from pyspark.sql import DataFrame, SparkSession

from studytide.jobs.loading import quarantine_events
from studytide.operators.audits import (
    count_column_violations,
    find_duplicate_keys,
    count_orphans,
)
from studytide.sources.dataset import Dataset
from studytide.sources.warehouse import create_scratch_warehouse


def audit_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null and allowed-value constraint."""
    return count_column_violations(Dataset(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and event IDs that would violate a unique constraint."""
    dataset = Dataset(spark, data_dir)
    duplicate_emails = find_duplicate_keys(dataset["students"], "students", ["email"])
    return duplicate_emails.unionByName(
        find_duplicate_keys(dataset["lms_events"], "lms_events", ["event_id"])
    )


def audit_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference a missing cohort, module or student, per foreign key."""
    return count_orphans(Dataset(spark, data_dir))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that violate the event table's constraints and return them with all rejection reasons."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset)
    quarantine_events(dataset["lms_events"], dataset, warehouse)
    rejected_events = warehouse.rejects("lms_events").read()
    return rejected_events.select(
        "event_id",
        "student_id",
        "module_id",
        "event_type",
        "event_ts",
        "reasons",
        "copies",
    )
