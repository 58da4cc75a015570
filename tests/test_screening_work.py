"""Test scan counts in event validation and that edge cases are accepted or rejected correctly. Events are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from studytide.operators.constraints import find_orphan_keys
from studytide.session import checkpoint, create_small_df
from studytide.sources.schemas import EVENTS, conform_to_schema
from studytide.streaming import events

EVENT_TS = datetime(2025, 1, 6, 8, tzinfo=UTC)


@pytest.fixture
def parents(spark):
    return {
        "students": create_small_df(spark, [(1,), (1,), (None,)], "student_id bigint"),
        "modules": create_small_df(spark, [(2,), (None,)], "module_id bigint"),
    }


def make_login_events(spark, ids):
    df = create_small_df(
        spark, ids, "event_id bigint, student_id bigint, module_id bigint"
    )
    return conform_to_schema(
        df.withColumns({"event_type": F.lit("login"), "event_ts": F.lit(EVENT_TS)}),
        EVENTS,
    )


def test_finds_orphans_for_all_foreign_keys_in_one_scan(spark, parents):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    ids = [
        (1, 1, 2),
        (2, 2, 1),
        (2, 2, 1),
        (3, None, 3),
        (4, 4, None),
        (None, None, None),
    ]
    orphan_keys = find_orphan_keys(
        make_login_events(spark, ids).filter(count_reads()), "lms_events", parents
    )
    assert sorted(
        row.student_id for row in orphan_keys["student_id"].rows.collect()
    ) == [2, 4]
    assert sorted(row.module_id for row in orphan_keys["module_id"].rows.collect()) == [
        1,
        3,
    ]
    assert rows_read.value == len(ids)


def test_empty_input_has_no_orphan_keys(spark, parents):
    orphan_keys = find_orphan_keys(make_login_events(spark, []), "lms_events", parents)
    assert [lookup.is_empty for lookup in orphan_keys.values()] == [True, True]


def test_initial_load_checkpoints_only_rejected_events(
    spark, parents, warehouse, tmp_path, monkeypatch
):
    checkpointed_rows = []
    monkeypatch.setattr(
        events,
        "checkpoint",
        lambda df: checkpointed_rows.extend(df.collect()) or checkpoint(df),
    )
    job = events.EventIngest(warehouse, str(tmp_path), parents)
    job.process(make_login_events(spark, [(1, 1, 2), (2, 9, 2)]), "stream@0")
    assert [row.event_id for row in warehouse["lms_events"].collect()] == [1]
    assert [row.event_id for row in checkpointed_rows] == [2]


def test_ingest_deduplicates_events_and_handles_empty_batches_and_null_keys(
    spark, parents, warehouse, tmp_path
):
    job = events.EventIngest(warehouse, str(tmp_path), parents)
    duplicates = [(1, 1, None), (2, None, 2)] * 2
    for batch_id, ids in enumerate(
        [[], [*duplicates, (None, 1, 2), (None, 1, 2)], [*duplicates, (3, 1, 2)]]
    ):
        job.process(make_login_events(spark, ids), f"stream@{batch_id}")
    assert [
        row.event_id for row in warehouse["lms_events"].orderBy("event_id").collect()
    ] == [None, 1, 3]
    assert job.refused.read().select("event_id", "reasons", "copies").collect() == [
        (2, "missing_student", 4)
    ]
