"""Test how many times a chronological split scans its input."""

from datetime import date

from pyspark.sql import functions as F

from studytide.columns import TIME_ORDER
from studytide.operators.splits import TEST, TRAIN, VALIDATION, split_chronologically


def test_finds_both_split_boundaries_in_two_scans(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda value: rows_read.add(1) or value, "bigint"
    ).asNondeterministic()
    week = F.date_add(
        F.lit(date(2025, 1, 6)), (F.col("student_id") % 7 * 7).cast("int")
    )
    df, n_rows = split_chronologically(
        spark.range(100)
        .select(count_reads("id").alias("student_id"))
        .withColumn("week_start", week)
    )
    assert rows_read.value == 2 * n_rows
    splits = [row["split"] for row in df.orderBy(*TIME_ORDER).collect()]
    assert splits == [TRAIN] * 70 + [VALIDATION] * 15 + [TEST] * 15
