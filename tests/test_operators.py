"""Test general operators against brute-force results and check that their query plans handle data skew."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.operators import histograms, joins, ordering
from studytide.operators.audits import find_duplicate_keys
from studytide.operators.clustering import SEED_SAMPLE
from studytide.operators.features import trends_for_week, with_trends
from studytide.operators.histograms import percentile, running_totals
from studytide.operators.joins import Lookup
from studytide.operators.listings import list_alerts, list_predictions, list_students
from studytide.operators.predictions import latest_predictions
from studytide.operators.splits import split_sizes
from studytide.operators.weekly import (
    expand_to_events,
    measures_from_totals,
    filter_recent_events,
    weekly_measures,
)
from studytide.session import create_small_df
from tests.comparing import assert_same_rows, to_pandas
from tests.odd_tables import WEEKS

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_number_rows_across_partitions_with_skewed_sort_key(spark):
    values = [
        (None if n % 7 == 0 else min(n % 9, 3), n)
        for n in random.Random(0).sample(range(500), 500)
    ]
    df = create_small_df(spark, values, "hot int, id int")
    numbered_df, total = ordering.number_rows(
        df, [F.desc_nulls_first("hot"), "id"], start=10
    )
    expected = sorted(
        values, key=lambda row: (row[0] is not None, -(row[0] or 0), row[1])
    )
    assert (
        total == 500
        and numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    )
    assert {row.position: (row.hot, row.id) for row in numbered_df.collect()} == dict(
        enumerate(expected, 10)
    )


@pytest.mark.parametrize("top_k_limit", [0, 10_000], ids=["deep", "shallow"])
def test_single_page_matches_full_pagination(odd, monkeypatch, top_k_limit):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    listing = list_alerts(odd["alerts"])
    assert_same_rows(
        listing.page(offset=100), listing.pages().where("page = 2").drop("page")
    )
    assert listing.page(limit=5, offset=300).isEmpty()
    with pytest.raises(ValueError, match="limit"):
        listing.page(limit=0)


def test_listing_filters_are_optional_and_combine(odd):
    alerts = to_pandas(odd["alerts"])
    predictions = to_pandas(odd["predictions"])
    expected = (
        (alerts.student_id == 1)
        & (alerts.severity == "info")
        & alerts.resolved_at.notna()
    )
    assert (
        list_alerts(
            odd["alerts"], student_id=1, severity="info", resolved=True
        ).rows.count()
        == expected.sum()
    )
    expected = (predictions.student_id == 1) & (predictions.risk_label == "low")
    assert (
        list_predictions(
            odd["predictions"], student_id=1, risk_label="low"
        ).rows.count()
        == expected.sum()
    )
    assert (
        list_students(odd["students"], odd["predictions"]).rows.count()
        == odd["students"].count()
    )
    assert list_students(
        odd["students"], odd["predictions"], cohort_id=0
    ).rows.isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    keys = ["hot"] * 150 + [None] * 90 + ["unknown"] * 60 + ["a", "b", "c"]
    fact_df = create_small_df(
        spark, [(key, n // 2) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(fact_df, how),
        fact_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("band_width", [None, 3.0])
def test_histogram_percentiles_match_numpy(spark, monkeypatch, band_width):
    monkeypatch.setattr(histograms, "MAX_UNBANDED_VALUES", 0)
    rng = np.random.default_rng(0)
    samples = {
        "one": [4.0],
        "two": [-1.0, 2.0],
        "tied": [5.0] * 9 + [6.0],
        "many": rng.normal(0, 9, 400).round(),
    }
    df = create_small_df(
        spark,
        [(k, float(v)) for k, vs in samples.items() for v in vs],
        "key string, value double",
    )
    totals_df = running_totals(
        df.groupBy("key", "value").count(), ["key"], ["count"], band_width
    )
    percents = [0, 1, 50, 75, 90, 100]
    for key, *actual in (
        totals_df.groupBy("key")
        .agg(*(percentile("count", p) for p in percents))
        .collect()
    ):
        assert actual == pytest.approx(np.percentile(samples[key], percents))


def test_split_sizes_are_exact():
    assert list(split_sizes(90).values()) == [63, 13, 14]
    assert list(split_sizes(1).values()) == [0, 0, 1]
    with pytest.raises(ValueError, match="train"):
        split_sizes(10, 50, 50)


def test_finds_duplicate_composite_keys(odd):
    weekly_df = odd["weekly_features"]
    first_row = weekly_df.where("id = 0").first()
    key_cols = ["student_id", "week_start"]
    duplicates_df = find_duplicate_keys(
        weekly_df.unionByName(weekly_df.where("id = 0")), "weekly_features", key_cols
    )
    assert duplicates_df.select("key_value", "copies").collect() == [
        (f"{first_row.student_id}|{first_row.week_start}", 2)
    ]


def test_measures_from_totals_match_measures_from_expanded_events(odd):
    events_df = expand_to_events(odd["weekly_features"])
    events_with_id_df = events_df.withColumn(
        "event_id", F.xxhash64("student_id", "week_start", "event_type", "seq")
    )
    assert_same_rows(
        measures_from_totals(odd["weekly_features"]), weekly_measures(events_with_id_df)
    )


@pytest.mark.parametrize("week", [WEEKS[1], WEEKS[20], WEEKS[-1]])
def test_single_week_trends_match_full_history_trends(odd, week):
    weekly_df = odd["weekly_features"]
    assert_same_rows(
        trends_for_week(weekly_df, week),
        with_trends(weekly_df).where(F.col("week_start") == week),
    )


def test_recent_events_scan_uses_predicate_pushdown_and_column_pruning(odd, capsys):
    plan = get_query_plan(
        weekly_measures(filter_recent_events(odd["lms_events"], 2)), capsys
    )
    assert "GreaterThanOrEqual(event_ts" in plan and "metadata" not in plan


def test_latest_predictions_apply_window_group_limit_before_shuffle(odd, capsys):
    assert "row_number(), 1, Partial" in get_query_plan(
        latest_predictions(odd["predictions"]), capsys
    )


def test_seed_sample_size_allows_window_group_limit_before_shuffle(odd, capsys):
    sample_df = ordering.top_per_key(
        odd["students"], ["cohort_id"], ["student_id"], SEED_SAMPLE
    )
    assert f"row_number(), {SEED_SAMPLE}, Partial" in get_query_plan(sample_df, capsys)
