"""Build the feature store and keep the weekly features table up to date."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import LABEL, PLATFORM, STUDENT_WEEK, TIME_ORDER
from studytide.errors import NoDataError
from studytide.functions.numeric import zero_if_null
from studytide.jobs.ingest import degree_files, ingest_degree, ingest_vle, vle_files
from studytide.operators.features import build_feature_rows, has_dropout_dates
from studytide.operators.ordering import NumberedRows, number_rows_without_shuffle
from studytide.operators.weekly import (
    latest_week,
    measures_from_totals,
    filter_recent_events,
    weekly_measures,
)
from studytide.session import checkpoint, run_concurrently
from studytide.sources.database import Database
from studytide.sources.dataset import Dataset
from studytide.sources.feature_store import get_feature_store
from studytide.sources.table import Table
from studytide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each external source to its (file locator, ingestion job) pair.
EXTERNAL_SOURCES = {
    "degree": (degree_files, ingest_degree),
    "vle": (vle_files, ingest_vle),
}
SOURCES = (PLATFORM, *EXTERNAL_SOURCES)


class FeatureSummary(NamedTuple):
    """Row, student and week counts and the positive label rate of a feature store."""

    n_rows: int
    n_students: int
    n_weeks: int
    label_rate: float


class FeatureRun(NamedTuple):
    """The feature store written by a run and its summary statistics."""

    store: Table
    summary: FeatureSummary


def build_features(
    inputs: Dataset | Database | Warehouse,
    output_dir: str,
    source: str = PLATFORM,
    *,
    weeks_back: int = 0,
    raw_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> FeatureRun:
    """Write the feature store for ``source`` and, if ``warehouse`` is given, overwrite its weekly table.

    Platform events and students are read from ``inputs``. External sources are read from ``raw_dir``
    and are first ingested from ``inputs`` if their files are missing.
    """
    if source not in SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; choose from {', '.join(SOURCES)}."
        )
    if weeks_back < 0:
        raise ValueError("weeks_back must not be negative.")
    if source == PLATFORM:
        measures = weekly_measures(
            filter_recent_events(inputs["lms_events"], weeks_back)
        )
        students = inputs["students"]
    else:
        measures, students = _load_external_source(
            inputs, source, raw_dir or f"{output_dir}/raw", weeks_back
        )
    weekly_df, n_rows = _assign_ids(measures)
    if not n_rows:
        raise NoDataError(f"Source {source!r} has no events to build features from.")

    store = get_feature_store(inputs.spark, output_dir, source)

    def write_store() -> FeatureSummary:
        store.replace(
            build_feature_rows(
                weekly_df, students, by_date=has_dropout_dates(weekly_df, students)
            )
        )
        n_students, label_rate = (
            store.read().agg(F.count_distinct("student_id"), F.avg(LABEL)).first()
        )
        return FeatureSummary(n_rows, n_students, len(store.partitions()), label_rate)

    write_tasks = (
        [lambda: warehouse.table("weekly_features").replace(weekly_df)]
        if warehouse
        else []
    )
    summary = run_concurrently(inputs.spark, write_store, *write_tasks)[0]
    log_args = (
        summary.n_rows,
        summary.n_students,
        summary.n_weeks,
        100 * summary.label_rate,
    )
    log.info(
        "Wrote %d rows of %d students over %d weeks; %.1f%% are labelled as dropping out.",
        *log_args,
    )
    return FeatureRun(store, summary)


def refresh_weekly(
    events: DataFrame, warehouse: Warehouse, weeks_back: int = 0
) -> None:
    """Overwrite the weekly table with measures for the ``weeks_back`` lookback window (0 for all weeks)."""
    warehouse.table("weekly_features").replace(
        _assign_ids(weekly_measures(filter_recent_events(events, weeks_back))).rows
    )


def upsert_weekly(
    events: DataFrame, students: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert weekly measures for known students and return the full weekly table.

    Matched rows get new measures but retain their id and risk score. Only the week partitions in
    ``events`` are rewritten. ``merge_action`` marks each row as inserted, updated or kept.
    """
    table = warehouse.table("weekly_features")
    existing_df = table.read()
    incoming_df = checkpoint(
        weekly_measures(events).join(students, "student_id", "left_semi")
    )
    affected_partitions, (max_id,) = run_concurrently(
        warehouse.spark,
        lambda: table.partitions_of(incoming_df),
        existing_df.agg(zero_if_null(F.max("id"))).first,
    )
    keys = list(STUDENT_WEEK)
    target_df = table.read(affected_partitions)
    merged_df = incoming_df.join(
        target_df.select(*keys, "id", "dropout_risk_score"), keys, "left"
    )
    updated_df = merged_df.filter(F.col("id").isNotNull()).withColumn(
        "merge_action", F.lit("updated")
    )
    inserted_df = _assign_ids(merged_df.filter(F.col("id").isNull()), max_id + 1).rows
    changed_df = checkpoint(
        updated_df.unionByName(
            inserted_df.withColumn("merge_action", F.lit("inserted"))
        )
    )
    unchanged_df = table.read(
        set(table.partitions()) - set(affected_partitions)
    ).unionByName(target_df.join(incoming_df, keys, "left_anti"))
    table.upsert(changed_df)
    return unchanged_df.withColumn("merge_action", F.lit("kept")).unionByName(
        changed_df
    )


def _assign_ids(measures: DataFrame, first_id: int = 1) -> NumberedRows:
    """Assign row ids without a shuffle, since they only need to be unique, not globally ordered."""
    return number_rows_without_shuffle(
        measures.sortWithinPartitions(*TIME_ORDER), "id", first_id
    )


def _load_external_source(
    inputs: Dataset, source: str, raw_dir: str, weeks_back: int
) -> tuple[DataFrame, DataFrame]:
    locate_files, ingest_source = EXTERNAL_SOURCES[source]
    ingested_files = locate_files(inputs.spark, raw_dir)
    if not ingested_files.exist():
        ingest_source(inputs, raw_dir)
    totals, students = run_concurrently(
        inputs.spark, ingested_files.read_weeks, ingested_files.read_students
    )
    measures = measures_from_totals(totals)
    if weeks_back and (max_week := latest_week(measures)):
        measures = measures.filter(
            F.col("week_start") >= max_week - timedelta(weeks=weeks_back)
        )
    return measures, students
