"""Cohort-level metrics. Rows are aggregated before any join on the cohort key to avoid skew from large cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import DROPPED_OUT, RISK_LEVELS
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    zero_if_null,
    safe_divide,
    round_ratio,
    round_double,
    to_fixed_point,
)
from studytide.functions.risk import dropped_out
from studytide.operators.histograms import percentile, running_totals
from studytide.operators.ordering import number_rows, top_per_key
from studytide.operators.predictions import risk_counts, with_latest_risk

# Each engagement metric is the weekly mean of a measure; the fourth metric is the median risk.
MEAN_METRICS = {
    "avg_logins": "login_count",
    "avg_time_min": "total_time_min",
    "avg_quiz_pass_rate": "quiz_pass_rate",
}
MEDIAN_RISK = "dropout_risk_p50"
METRICS = (*MEAN_METRICS, MEDIAN_RISK)


def with_cohort(weekly: DataFrame, students: DataFrame) -> DataFrame:
    """Add each student's ``cohort_id`` to the weekly rows, dropping students without a cohort."""
    return weekly.drop("cohort_id").join(
        students.select("student_id", "cohort_id").dropna(), "student_id"
    )


def weekly_engagement(weekly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_students`` and the four ``METRICS`` per key and week, exact and unrounded.

    Rows are pre-aggregated by risk score, which has four decimal places, so computing the median
    sorts at most 10,002 rows per group.
    """
    group_cols = [*keys, "week_start"]
    per_score = weekly.groupBy(
        *group_cols, to_fixed_point("dropout_risk_score").alias("value")
    ).agg(
        F.count("*").alias("n"),
        F.count("dropout_risk_score").alias("scored"),
        *(
            F.sum(to_fixed_point(measure)).alias(f"{measure}_sum")
            for measure in MEAN_METRICS.values()
        ),
        *(F.count(measure).alias(f"{measure}_n") for measure in MEAN_METRICS.values()),
    )
    means = (
        (
            safe_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_n"))
            / FIXED_POINT_SCALE
        ).alias(metric)
        for metric, measure in MEAN_METRICS.items()
    )
    median = (percentile("scored", 50) / FIXED_POINT_SCALE).alias(MEDIAN_RISK)
    cumulative_counts = running_totals(per_score, group_cols, ["scored"])
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_students"), *means, median
    )


def recent_engagement(
    weekly: DataFrame, students: DataFrame, n_weeks: int = 16
) -> DataFrame:
    """Return each cohort's metrics for its latest ``n_weeks`` recorded weeks, rounded for display."""
    weekly_metrics = weekly_engagement(with_cohort(weekly, students), ["cohort_id"])
    return top_per_key(
        weekly_metrics, ["cohort_id"], [F.desc("week_start")], n_weeks
    ).select(
        "cohort_id",
        "week_start",
        round_double("avg_logins", 2, half_away=True).alias("avg_logins"),
        round_double("avg_time_min", 2, half_away=True).alias("avg_time_min"),
        round_double("avg_quiz_pass_rate", 4, half_away=True).alias("avg_quiz_pass"),
        round_double(MEDIAN_RISK, 4, half_away=True).alias(MEDIAN_RISK),
    )


def student_counts(
    cohorts: DataFrame,
    students: DataFrame,
    *extra_aggs: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return every cohort with its total, active and dropped-out student counts and its dropout rate.

    ``extra_aggs`` are additional aggregates over the cohort's students. Each student is weighted by
    ``weight`` (default 1). Students with a null status count as neither active nor dropped out.
    """
    weight = F.lit(1) if weight is None else weight
    count_exprs = {
        "total_students": weight,
        "active_students": F.when(F.col("status") != DROPPED_OUT, weight),
        "dropout_count": F.when(dropped_out(), weight),
    }
    dropout_rate = round_ratio(
        zero_if_null(F.sum(count_exprs["dropout_count"])),
        F.sum(weight),
        4,
        half_away=True,
    )
    sums = (F.sum(expr).alias(name) for name, expr in count_exprs.items())
    per_cohort = students.groupBy("cohort_id").agg(
        *sums, dropout_rate.alias("dropout_rate"), *extra_aggs
    )
    return cohorts.join(per_cohort, "cohort_id", "left").fillna(
        0, subset=list(count_exprs)
    )


def student_week_counts(
    cohorts: DataFrame, students: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Return ``student_counts`` with each student weighted by their number of recorded weeks (minimum 1)."""
    week_counts = weekly.groupBy("student_id").agg(F.count("*").alias("weeks"))
    return student_counts(
        cohorts,
        students.join(week_counts, "student_id", "left"),
        weight=F.coalesce("weeks", F.lit(1)),
    )


def cohort_statistics(
    cohorts: DataFrame, students: DataFrame, weekly: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return ``student_counts`` with each cohort's mean weekly activity and current risk distribution."""
    mean_metrics = {"avg_login_week": "login_count", "avg_score": "avg_score"}
    activity = weekly.groupBy("student_id").agg(
        *(
            F.sum(to_fixed_point(measure)).alias(f"{name}_sum")
            for name, measure in mean_metrics.items()
        ),
        *(
            (F.count(measure) * FIXED_POINT_SCALE).alias(f"{name}_n")
            for name, measure in mean_metrics.items()
        ),
    )
    cohort_stats = student_counts(
        cohorts,
        with_latest_risk(students, predictions).join(activity, "student_id", "left"),
        *(
            round_ratio(
                F.sum(f"{name}_sum"), F.sum(f"{name}_n"), 2, half_away=True
            ).alias(name)
            for name in mean_metrics
        ),
        *risk_counts(),
    )
    distribution = F.struct(
        *(zero_if_null(level).alias(level) for level in RISK_LEVELS)
    )
    return cohort_stats.withColumn("risk_distribution", distribution).drop(*RISK_LEVELS)


def dropout_by_name(students: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Rank cohort names by ascending dropout percentage. Cohorts with the same name are combined."""
    per_cohort = students.groupBy("cohort_id").agg(
        F.count("*").alias("total"), F.count_if(dropped_out()).alias("dropouts")
    )
    per_name = (
        cohorts.filter(F.col("name").isNotNull())
        .join(per_cohort, "cohort_id")
        .groupBy("name")
        .agg(F.sum("total").alias("total"), F.sum("dropouts").alias("dropouts"))
        .withColumn("dropout_pct", round_ratio(F.col("dropouts") * 100, "total", 1))
    )
    return number_rows(per_name, ["dropout_pct", "name"]).rows
