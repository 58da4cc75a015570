"""Test writing predictions, alerts and weekly risk scores."""

import json
from datetime import UTC, datetime, timedelta

from studytide.columns import MEASURES
from studytide.jobs import records
from studytide.operators.predictions import weekly_risk
from studytide.session import create_small_df
from studytide.sources.warehouse import create_scratch_warehouse
from tests.comparing import assert_same_rows, to_pandas
from tests.odd_tables import UNKNOWN_ID, WEEKS

NOW = datetime(2025, 6, 2, tzinfo=UTC)


def test_prediction_ids_are_contiguous_and_batch_writes_are_idempotent(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, "predictions")
    last_id = to_pandas(odd["predictions"]).prediction_id.max()
    for week in (WEEKS[0], WEEKS[0], "1999-01-04", WEEKS[1]):
        batch_df = odd["weekly_features"].where(f"week_start = '{week}'")
        stored_df = records.record_weekly_scores(warehouse, batch_df, str(week), NOW)
    inserted = to_pandas(
        warehouse["predictions"].where(f"prediction_id > {last_id}")
    ).sort_values("prediction_id")
    scored_df = odd["weekly_features"].where(
        f"week_start <= '{WEEKS[1]}' AND dropout_risk_score IS NOT NULL"
    )
    assert inserted.prediction_id.tolist() == list(
        range(last_id + 1, last_id + 1 + scored_df.count())
    )
    assert inserted.equals(inserted.sort_values(["scored_week", "student_id"]))
    assert list(json.loads(stored_df.first().features_snapshot)) == list(MEASURES)


def test_create_alerts_skips_write_when_no_alerts(odd, warehouse):
    assert records.create_alerts(
        warehouse, odd["predictions"].where("risk_label = 'low'"), "calm"
    ).isEmpty()
    assert "alerts" not in warehouse


def test_update_risk_is_idempotent_and_preserves_other_columns(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, "weekly_features")
    snapshots = [warehouse["weekly_features"]]
    for _ in range(2):
        records.update_risk(warehouse, weekly_risk(odd["predictions"]))
        snapshots.append(warehouse["weekly_features"])
    assert_same_rows(snapshots[2], snapshots[1])
    assert_same_rows(
        snapshots[2].drop("dropout_risk_score"), snapshots[0].drop("dropout_risk_score")
    )


def test_resolve_alerts_updates_by_id_and_only_reports_unknown_ids(spark, odd, caplog):
    warehouse = create_scratch_warehouse(spark, odd, "alerts")
    before = to_pandas(odd["alerts"]).set_index("alert_id")
    open_id, resolved_id = (
        int(before.index[before.resolved_at.isna() == is_open][0])
        for is_open in (True, False)
    )
    requests = [
        (open_id, NOW - timedelta(1), "early"),
        *((id_, NOW, "late") for id_ in (open_id, resolved_id, UNKNOWN_ID)),
    ]
    requests_df = create_small_df(
        spark, requests, "alert_id bigint, resolved_at timestamp, resolved_by string"
    )
    outcomes = dict(records.resolve_alerts(warehouse, requests_df).collect())
    assert outcomes == {
        open_id: "resolved",
        resolved_id: "overwritten",
        UNKNOWN_ID: "unknown",
    }
    assert "1 requests name an alert that does not exist" in caplog.text

    before.loc[[open_id, resolved_id], ["resolved_at", "resolved_by"]] = NOW, "late"
    after = to_pandas(warehouse["alerts"]).set_index("alert_id")
    assert after[before.columns].sort_index().equals(before.sort_index())
    new_alerts_df = records.create_alerts(
        warehouse, odd["predictions"], "after-an-upsert"
    )
    assert to_pandas(new_alerts_df).alert_id.min() == before.index.max() + 1
