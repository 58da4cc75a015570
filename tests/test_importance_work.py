"""Tests that permutation importance avoids redundant scoring."""

from datetime import date
from unittest.mock import Mock

from pyspark.sql import functions as F

from studytide.columns import LABEL
from studytide.models import explanation
from studytide.models.scaling import FeatureStats, Scaling


def test_rows_unchanged_by_permutation_are_not_rescored(spark, monkeypatch):
    keys = {"student_id": F.col("id"), "week_start": F.lit(date(2025, 1, 6))}
    values = {
        "varying": F.col("id") / 100,
        "constant": F.lit(1),
        LABEL: (F.col("id") >= 50).cast("int"),
    }
    model = Mock(
        scaling=Scaling(dict.fromkeys(("varying", "constant"), FeatureStats()))
    )
    scored_counts = []

    def fake_predict(_, df, vector):
        scored_counts.append(df.count())
        return df.withColumn("dropout_prob", vector[0])

    monkeypatch.setattr(explanation, "predict", fake_predict)
    varying, constant = explanation.permutation_importance(
        model, spark.range(100).withColumns(keys | values)
    ).collect()
    assert sum(scored_counts) == 200
    assert (
        varying.baseline_auc == constant.shuffled_auc == 1 and varying.importance > 0.3
    )
