"""Split student-weeks chronologically to prevent temporal leakage in model evaluation."""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import LABEL, STUDENT_WEEK, TIME_ORDER
from studytide.functions.numeric import safe_divide
from studytide.operators.ordering import NumberedRows, number_rows
from studytide.session import checkpoint, map_concurrently

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def split_sizes(n: int, validation_pct: int = 15, test_pct: int = 15) -> dict[str, int]:
    """Return the size of each split for ``n`` rows. Integer percentages keep the boundaries exact."""
    if min(validation_pct, test_pct) < 0 or validation_pct + test_pct >= 100:
        raise ValueError("The validation and test shares must leave rows to train on.")
    train_end = n * (100 - validation_pct - test_pct) // 100
    validation_end = n * (100 - test_pct) // 100
    return {
        TRAIN: train_end,
        VALIDATION: validation_end - train_end,
        TEST: n - validation_end,
    }


def split_chronologically(
    weekly: DataFrame, validation_pct: int = 15, test_pct: int = 15
) -> NumberedRows:
    """Assign each row to a ``split``, ordering by week and student.

    Rows are counted per week, and student ids are ranked only in the two weeks that contain a split
    boundary. The split is then a predicate on the keys, so the input rows are not shuffled.
    """
    weeks = sorted(weekly.groupBy("week_start").count().collect())
    offsets = list(accumulate((count for _, count in weeks), initial=0))
    sizes = split_sizes(offsets[-1], validation_pct, test_pct)
    boundaries = sizes[TRAIN], sizes[TRAIN] + sizes[VALIDATION]
    week_idx_by_boundary = {n: bisect_left(offsets, n) - 1 for n in boundaries if n}
    # A distributed sort reads its input twice, so checkpoint both boundary weeks in one pass first.
    is_boundary_week = F.col("week_start").isin(
        [weeks[week_idx].week_start for week_idx in week_idx_by_boundary.values()]
    )
    boundary_rows = checkpoint(weekly.filter(is_boundary_week).select(*STUDENT_WEEK))

    def is_in_first_n(n: int) -> Column:
        if n == 0:
            return F.lit(False)
        week_idx = week_idx_by_boundary[n]
        in_week = F.col("week_start") == weeks[week_idx].week_start
        ranked = number_rows(
            boundary_rows.filter(in_week).select("student_id"), ["student_id"]
        ).rows
        last_student_id = (
            ranked.filter(F.col("position") == n - offsets[week_idx]).first().student_id
        )
        return (F.col("week_start") < weeks[week_idx].week_start) | in_week & (
            F.col("student_id") <= last_student_id
        )

    predicates = map_concurrently(weekly.sparkSession, is_in_first_n, set(boundaries))
    return NumberedRows(
        weekly.withColumn("split", _split(*map(predicates.get, boundaries))),
        offsets[-1],
    )


def chronological_positions(
    weekly: DataFrame, validation_pct: int = 15, test_pct: int = 15
) -> DataFrame:
    """Return each row's keys, its ``position`` when ordered by week and student, and its ``split``."""
    numbered, n = number_rows(weekly.select(*STUDENT_WEEK), TIME_ORDER)
    sizes = split_sizes(n, validation_pct, test_pct)
    position = F.col("position")
    return numbered.withColumn(
        "split", _split(position <= sizes[TRAIN], position <= n - sizes[TEST])
    )


def _split(in_training: Column, before_test: Column) -> Column:
    return F.when(in_training, TRAIN).when(before_test, VALIDATION).otherwise(TEST)


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the size, date range, label prevalence and positive class weight of each ``split``."""
    counts = labelled.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("student_id").alias("n_students"),
        F.sum(LABEL).alias("n_positive"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    weight = safe_divide(
        F.col("n_rows") - F.col("n_positive"), F.greatest("n_positive", F.lit(1))
    )
    return counts.withColumns(
        {"label_rate": safe_divide("n_positive", "n_rows"), "positive_weight": weight}
    )
