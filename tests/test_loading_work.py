"""Tests for scan counts during loading and row count reconciliation in edge cases. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from studytide.jobs import loading
from studytide.jobs.loading import load_export, reset_and_reload
from studytide.operators import joins
from studytide.sources.table import Table
from tests.test_loading import write_export

EVENT_HEADER = "event_id,student_id,module_id,event_type,event_ts"
EVENT_TIMESTAMP = "2025-01-06 08:00:00"
N_EVENTS = 500


@pytest.fixture
def passes(spark, monkeypatch):
    """Return a callable that reports rows read from staged files and tables as a number of full event log scans."""
    rows_read = spark.sparkContext.accumulator(0)
    original_stage = loading.stage
    original_scan = Table._scan
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        loading, "stage", lambda df: original_stage(df).filter(count_row_udf())
    )
    monkeypatch.setattr(
        Table, "_scan", lambda *args: original_scan(*args).filter(count_row_udf())
    )
    return lambda: rows_read.value // N_EVENTS


@pytest.fixture
def export(tmp_path):
    """Write an export with valid events, one duplicate and one event referencing an unknown student."""
    events = [
        f"{event_id},1,1,login,{EVENT_TIMESTAMP}" for event_id in (0, *range(N_EVENTS))
    ]
    files = {
        "modules": ["module_id,name", "1,A"],
        "students": ["student_id,email", "1,a@example.org"],
        "lms_events": [EVENT_HEADER, *events, f"-1,2,1,login,{EVENT_TIMESTAMP}"],
    }
    return write_export(tmp_path / "export", files)


def test_reload_counts_rows_without_extra_scans(export, warehouse, passes):
    counts = {
        row.table_name: row.rows_after
        for row in reset_and_reload(export, warehouse).collect()
    }
    assert 0 < passes() <= 7
    assert (
        counts == {name: warehouse[name].count() for name in counts}
        and counts["lms_events"] == N_EVENTS
    )


def test_row_counts_reconcile_for_empty_files_and_null_key_duplicates(
    warehouse, tmp_path
):
    files = {
        "cohorts": [],
        "modules": ["module_id,name"],
        "students": [
            "student_id,email",
            *[",a@example.org"] * 3,
            ",",
            ",",
            *["1,a@example.org"] * 2,
        ],
    }
    export_dir = write_export(tmp_path / "odd", files)
    expected = [
        ("cohorts", 0, 0, 0, 0),
        ("modules", 0, 0, 0, 0),
        ("students", 7, 4, 2, 1),
    ]
    assert load_export(export_dir, warehouse) == expected
    assert load_export(export_dir, warehouse) == expected


def test_duplicates_and_rejects_are_detected_in_single_pass(export, warehouse, passes):
    assert load_export(export, warehouse)[-1] == (
        "lms_events",
        N_EVENTS + 2,
        1,
        1,
        N_EVENTS,
    )
    assert 0 < passes() <= 6


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_duplicates_and_key_conflicts_retain_all_reject_reasons(
    warehouse, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    load_export(
        write_export(tmp_path / "first", {"students": ["student_id,email", "1,a"]}),
        warehouse,
    )
    duplicated = ["1,a,", "2,b,", "3,b,gone", "4,d,", "6,,", ",b,"]
    unique = ["1,z,", "4,e,gone", "5,d,", "7,g,", ",h,"]
    second_dir = write_export(
        tmp_path / "second",
        {"students": ["student_id,email,status", *duplicated, *unique, *duplicated]},
    )
    assert load_export(second_dir, warehouse) == [("students", 17, 6, 9, 2)]
    assert sorted(row.student_id for row in warehouse["students"].collect()) == [
        1,
        2,
        7,
    ]
    rejected_df = (
        warehouse.rejects("students")
        .read()
        .select("student_id", "email", "reasons", "copies")
    )
    assert rejected_df.orderBy("student_id", "email").collect() == [
        (None, "b", "missing_id", 2),
        (None, "h", "missing_id", 1),
        (1, "a", "duplicate_student_id,stored_student_id,stored_email", 2),
        (1, "z", "duplicate_student_id,stored_student_id", 1),
        (3, "b", "bad_status,duplicate_email", 2),
        (4, "d", "duplicate_student_id", 2),
        (4, "e", "bad_status,duplicate_student_id", 1),
        (5, "d", "duplicate_email", 1),
        (6, None, "missing_email", 2),
    ]
