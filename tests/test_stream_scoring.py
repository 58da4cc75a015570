"""Test that streaming inference scores each row only once."""

from datetime import date
from unittest.mock import Mock

from pyspark.sql import functions as F

from studytide.models import dropout
from studytide.models.dropout import DropoutModel
from studytide.models.scaling import Scaling
from studytide.streaming.risk import ScoreAndAlert


def test_each_row_in_batch_is_scored_once(spark, warehouse, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score_and_count(_):
        call_count.add(1)
        return 0.9

    monkeypatch.setattr(
        dropout,
        "predict",
        lambda _, df, __: df.withColumn("dropout_prob", score_and_count("student_id")),
    )
    monkeypatch.setattr(
        DropoutModel, "load", Mock(return_value=DropoutModel(Scaling({}), Mock()))
    )
    batch_df = spark.range(20).select(
        F.col("id").alias("student_id"), F.lit(date(2025, 1, 6)).alias("week_start")
    )
    ScoreAndAlert(warehouse, str(tmp_path / "job"), str(tmp_path / "model")).process(
        batch_df, "first"
    )
    assert (
        call_count.value
        == warehouse["predictions"].count()
        == warehouse["alerts"].count()
        == 20
    )
