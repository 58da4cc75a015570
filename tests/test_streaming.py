"""Test that each stream matches its batch result despite late, duplicate and out-of-order rows and a job restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studytide.functions.dates import utc_monday
from studytide.plans import quality_sql, streams_sql
from studytide.sources.schemas import INPUT_TABLES
from studytide.sources.table import Table
from studytide.streaming import base
from studytide.streaming.base import read_parquet_stream
from studytide.streaming.events import (
    CohortEngagement,
    EventIngest,
    WeeklyMeasures,
    WeeklyTrends,
)
from studytide.streaming.risk import LatestRisk, RiskAlerts
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run_roughly(spark, tmp_path, stop_once, monkeypatch):
    """Run a job on three unevenly sized files, failing the second micro-batch before it writes ``fail_on_table``."""
    monkeypatch.setattr(base, "MAX_FOLDERS", 1)

    def run(job, source, fail_on_table):
        rows = odd_tables.build_edge_case_tables()[source]
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream = read_parquet_stream(
            spark, str(input_dir), INPUT_TABLES[source], max_files=1
        )
        first_split = len(rows) // 3
        second_split = len(rows) - 40
        pq.write_table(
            odd_tables.to_arrow_table(source, rows[first_split:second_split]),
            input_dir / "1.parquet",
        )
        job.catch_up(stream)
        pq.write_table(
            odd_tables.to_arrow_table(source, rows[:first_split]),
            input_dir / "2.parquet",
        )
        stop_once(fail_on_table)
        with pytest.raises(StreamingQueryException, match="stopped before writing"):
            job.catch_up(stream)
        pq.write_table(
            odd_tables.to_arrow_table(source, rows[second_split:]),
            input_dir / "3.parquet",
        )
        job.catch_up(stream)
        return job

    return run


def assert_matches_sql(df, sql, folder):
    expected = run_sql(sql, folder)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_event_ingest(odd, warehouse, tmp_path, run_roughly):
    run_roughly(EventIngest(warehouse, str(tmp_path), odd), "lms_events", "lms_events")
    accepted_df = warehouse["lms_events"].withColumn(
        "week_start", utc_monday("event_ts")
    )
    assert_matches_sql(accepted_df, streams_sql.ACCEPTED_EVENTS, odd.folder)
    assert_matches_sql(
        warehouse.rejects("lms_events").read(), quality_sql.REJECTED_EVENTS, odd.folder
    )


def test_rejected_duplicate_counts_accumulate_across_micro_batches(
    odd, warehouse, tmp_path
):
    job = EventIngest(warehouse, str(tmp_path), odd)
    invalid_df = odd["lms_events"].filter("event_ts IS NULL").limit(1)
    for batch_id in ("stream@0", "stream@1", "stream@1"):
        job.process(invalid_df, batch_id)
    assert [row.copies for row in warehouse.rejects("lms_events").read().collect()] == [
        2
    ]


def test_single_student_batch_reads_only_that_students_partition(
    spark, odd, tmp_path, monkeypatch
):
    job = WeeklyTrends(spark, str(tmp_path))
    events_df = odd["lms_events"]
    job.process(events_df, "stream@0")
    files_read, original_read = set(), Table.read

    def spy_read(table, *partitions):
        df = original_read(table, *partitions)
        files_read.update(file for file in df.inputFiles() if "/weekly_trends/" in file)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    job.process(
        events_df.filter("student_id = 2").withColumn("event_id", -events_df.event_id),
        "stream@1",
    )
    assert len(job.table.partitions()) > 4 and len(files_read) == 1


def test_weekly_measures(spark, odd_dir, tmp_path, run_roughly):
    job = run_roughly(WeeklyMeasures(spark, str(tmp_path)), "lms_events", "seen_events")
    assert_matches_sql(job.table.read(), streams_sql.WEEKLY_MEASURES, odd_dir)


def test_weekly_trends(spark, odd_dir, tmp_path, run_roughly):
    job = run_roughly(WeeklyTrends(spark, str(tmp_path)), "lms_events", "seen_events")
    assert_matches_sql(job.table.read(), streams_sql.WEEKLY_TRENDS, odd_dir)


@pytest.mark.parametrize("last_table", ["counted_students", "seen_events"])
def test_cohort_engagement(spark, odd, tmp_path, run_roughly, last_table):
    job = run_roughly(
        CohortEngagement(spark, str(tmp_path), odd), "lms_events", last_table
    )
    assert_matches_sql(job.table.read(), streams_sql.COHORT_ENGAGEMENT, odd.folder)


def test_risk_alerts(odd_dir, warehouse, tmp_path, run_roughly):
    run_roughly(RiskAlerts(warehouse, str(tmp_path)), "predictions", "alerts")
    assert_matches_sql(warehouse["alerts"], streams_sql.RISK_ALERTS, odd_dir)
    ids = sorted(row.alert_id for row in warehouse["alerts"].collect())
    assert ids == list(range(1, len(ids) + 1))


def test_latest_risk(spark, odd_dir, tmp_path, run_roughly):
    job = run_roughly(LatestRisk(spark, str(tmp_path)), "predictions", "latest_risk")
    assert_matches_sql(job.table.read(), streams_sql.LATEST_RISK, odd_dir)
