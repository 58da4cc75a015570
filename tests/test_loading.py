"""Tests for loading, quarantining and cascading deletes. All personal data here is synthetic."""

import csv
import gzip
import io

import pytest

from studytide.errors import MissingInputError
from studytide.jobs.deletion import delete_cascading
from studytide.jobs.loading import (
    EXPORTED_TABLES,
    export_tables,
    load_export,
    quarantine_events,
    reset_and_reload,
)
from studytide.operators import joins
from studytide.operators.audits import count_orphans
from studytide.plans.quality_sql import REJECTED_EVENTS
from studytide.session import create_small_df
from studytide.sources import csv_files
from studytide.sources.dataset import Dataset
from studytide.sources.warehouse import create_scratch_warehouse
from tests.comparing import assert_same_rows, run_sql, to_pandas
from tests.odd_tables import UNKNOWN_ID

EXPORT_FILES = {
    "cohorts": [
        "cohort_id,name,start_date",
        "1,A,2024-09-02",
        "2,,2024-09-02",
        "3,C,soon",
    ],
    "students": [
        "student_id,email,cohort_id,status,not_a_column",
        "1,a@example.org,1,enrolled,x",
        "1,a@example.org,1,enrolled,x",
        "2,b@example.org,2,enrolled,x",
        "3,b@example.org,1,gone,x",
        "4,A@example.org,,,x",
        "5,e@example.org,1,enrolled,x",
        "5,f@example.org,1,enrolled,x",
        ",g@example.org,1,enrolled,x",
    ],
    "lms_events": [
        "event_id,student_id,module_id,event_type,event_ts",
        "1,1,,login,2025-01-06 08:00:00",
        "2,2,,login,2025-01-06 08:00:00",
        "3,4,7,login,never",
    ],
}
EXPECTED_LOAD_COUNTS = [
    ("cohorts", 3, 0, 2, 1),
    ("students", 8, 1, 5, 2),
    ("lms_events", 3, 0, 2, 1),
]


def write_export(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines))
    return str(folder)


def reasons(warehouse, table_name):
    return sorted(row.reasons for row in warehouse.rejects(table_name).read().collect())


def test_interrupted_load_resumes_and_row_counts_reconcile(
    warehouse, tmp_path, stop_once, caplog
):
    export_dir = write_export(tmp_path / "export", EXPORT_FILES)
    stop_once("lms_events")
    with pytest.raises(InterruptedError):
        load_export(export_dir, warehouse)
    assert load_export(export_dir, warehouse) == EXPECTED_LOAD_COUNTS
    assert "no modules.csv" in caplog.text
    assert [warehouse[name].count() for name in EXPORTED_TABLES] == [1, 0, 2, 1]
    assert reasons(warehouse, "lms_events") == [
        "unknown_module,missing_time",
        "unknown_student",
    ]
    assert reasons(warehouse, "students") == [
        "bad_status,duplicate_email",
        "duplicate_student_id",
        "duplicate_student_id",
        "missing_id",
        "unknown_cohort",
    ]


def test_gzip_export_limits_records_per_file_and_preserves_all_rows(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setitem(csv_files.GZIP_OPTIONS, "maxRecordsPerFile", 50)
    export_tables(spark, odd, str(tmp_path))
    csv_texts = [
        gzip.decompress(part.read_bytes()).decode()
        for part in tmp_path.glob("lms_events.csv/*/part-*")
    ]
    row_counts = [
        len(list(csv.DictReader(io.StringIO(text, newline="")))) for text in csv_texts
    ]
    assert max(row_counts) == 50 and sum(row_counts) == odd["lms_events"].count()
    assert_same_rows(
        Dataset(spark, str(tmp_path))["lms_events"], odd["lms_events"].replace("", None)
    )


def test_incremental_load_inserts_only_new_keys_unless_truncating(warehouse, tmp_path):
    load_export(
        write_export(
            tmp_path / "first", {"students": ["student_id,email", "1,a@example.org"]}
        ),
        warehouse,
    )
    lines = [
        "student_id,email",
        "1,b@example.org",
        "2,a@example.org",
        "3,c@example.org",
    ]
    second_dir = write_export(tmp_path / "second", {"students": lines})
    assert load_export(second_dir, warehouse) == [("students", 3, 0, 2, 1)]
    assert reasons(warehouse, "students") == ["stored_email", "stored_student_id"]
    assert load_export(second_dir, warehouse, truncate=True) == [
        ("students", 3, 0, 0, 3)
    ]
    assert warehouse["students"].count() == 3 and reasons(warehouse, "students") == []


def test_unparseable_number_is_rejected_with_raw_value(warehouse, tmp_path):
    lines = [
        "module_id,cohort_id,name,difficulty",
        "1,,A,70000",
        "2,,B,6.5",
        "2,,B,6.5",
        "3,C-17,C,",
        "4,,D,5.0",
    ]
    assert load_export(
        write_export(tmp_path / "export", {"modules": lines}), warehouse
    ) == [("modules", 5, 1, 3, 1)]
    assert reasons(warehouse, "modules") == ["unreadable_value"] * 3
    raw_values = [
        row.unreadable for row in sorted(warehouse.rejects("modules").read().collect())
    ]
    assert raw_values == [
        '{"difficulty":"70000"}',
        '{"difficulty":"6.5"}',
        '{"cohort_id":"C-17"}',
    ]


def test_truncate_cascades_to_dependent_tables_after_interruption(
    spark, odd, tmp_path, stop_once
):
    warehouse = create_scratch_warehouse(spark, odd, "modules", "students", "alerts")
    export_dir = write_export(tmp_path / "in", EXPORT_FILES)
    stop_once("lms_events")
    with pytest.raises(InterruptedError):
        reset_and_reload(export_dir, warehouse)
    assert reset_and_reload(export_dir, warehouse).collect() == [
        *(
            ("cohorts", 1, "request", 1),
            ("modules", 0, "request", 0),
            ("students", 2, "request", 2),
        ),
        ("lms_events", 0, "request", 1),
        *(
            (name, 0, "cascade", 0)
            for name in ("weekly_features", "predictions", "alerts")
        ),
    ]
    assert set(odd["alerts"].columns) <= set(warehouse["alerts"].columns)


def test_missing_input_directory_does_not_truncate_tables(odd, warehouse, tmp_path):
    warehouse.table("cohorts").replace(odd["cohorts"])
    with pytest.raises(MissingInputError):
        load_export(str(tmp_path / "mistyped"), warehouse, truncate=True)
    assert_same_rows(warehouse["cohorts"], odd["cohorts"])


@pytest.mark.parametrize("broadcast_bytes", [0, 1000, joins.BROADCAST_BYTES])
def test_each_event_is_either_loaded_or_quarantined(
    odd, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    quarantine_events(odd["lms_events"], odd, warehouse)
    rejected_df = warehouse.rejects("lms_events").read()
    expected = run_sql(REJECTED_EVENTS, odd.folder)
    assert_same_rows(rejected_df.select(*expected.column_names), expected)
    all_events_df = warehouse["lms_events"].unionByName(
        rejected_df.drop("reasons", "unreadable", "copies")
    )
    assert_same_rows(all_events_df, odd["lms_events"].distinct())


def test_cascading_delete_creates_no_orphans_and_is_idempotent(spark, odd, warehouse):
    delete_requests = {
        "students": create_small_df(
            spark, [(1,), (1,), (2,), (UNKNOWN_ID,), (None,)], "student_id bigint"
        ),
        "cohorts": create_small_df(spark, [(1,)], "cohort_id bigint"),
        "modules": create_small_df(spark, [(3,)], "module_id bigint"),
    }
    warehouse.rejects("students").replace(odd["students"].where("student_id <= 3"))
    counts = to_pandas(delete_cascading(odd, delete_requests, warehouse)).set_index(
        "table_name"
    )
    events = to_pandas(odd["lms_events"])
    is_deleted = events.student_id.isin([1, 2])
    expected = [
        len(events),
        is_deleted.sum(),
        (~is_deleted & (events.module_id == 3)).sum(),
        (~is_deleted).sum(),
    ]
    assert counts.loc["lms_events"].tolist() == expected
    assert (counts.rows_after == counts.rows_before - counts.rows_deleted).all()
    assert to_pandas(count_orphans(warehouse)).missing_keys.max() == len([UNKNOWN_ID])
    assert_same_rows(
        warehouse["students"].drop("cohort_id"),
        odd["students"].where("student_id > 2").drop("cohort_id"),
    )
    assert [
        row.student_id for row in warehouse.rejects("students").read().collect()
    ] == [3]

    rerun_counts = to_pandas(
        delete_cascading(warehouse, delete_requests, warehouse)
    ).set_index("table_name")
    assert rerun_counts.rows_deleted.sum() == rerun_counts.rows_nulled.sum() == 0
    assert rerun_counts.rows_after.to_dict() == counts.rows_after.to_dict()
