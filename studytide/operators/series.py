"""Weekly time series for forecasting, one per cohort and engagement metric.

After aggregation each cohort has one row per week, so window partition size is bounded by the
number of weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.numeric import zero_if_null
from studytide.operators.cohorts import METRICS, weekly_engagement, with_cohort

SERIES_KEYS = ("cohort_id", "metric")
MIN_COHORT_WEEKS = 8
MIN_SERIES_POINTS = 6


def scored_cohort_weeks(
    weekly: DataFrame, students: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Aggregate weekly metrics for each cohort in ``cohorts``, using only rows that have a risk score."""
    scored = with_cohort(
        weekly.filter(F.col("dropout_risk_score").isNotNull()), students
    )
    cohort_names = cohorts.select("cohort_id", F.col("name").alias("cohort_name"))
    return weekly_engagement(scored, ["cohort_id"]).join(cohort_names, "cohort_id")


def _unpivot_metrics(cohort_weeks: DataFrame) -> DataFrame:
    """Unpivot to one row per cohort, metric and week, adding ``n_weeks`` per cohort and ``n_points`` per series."""
    stack_args = ", ".join(f"'{metric}', {metric}" for metric in METRICS)
    return (
        cohort_weeks.withColumn(
            "n_weeks", F.count("*").over(Window.partitionBy("cohort_id"))
        )
        .selectExpr(
            "*",
            "week_start AS ds",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, y)",
        )
        .withColumn(
            "n_points",
            F.count_if(F.col("y") > 0).over(Window.partitionBy(*SERIES_KEYS)),
        )
    )


def clean_series(cohort_weeks: DataFrame) -> DataFrame:
    """Return the positive points ``(ds, y)`` of every series that is long enough to forecast."""
    predicate = (
        f"y > 0 AND n_weeks >= {MIN_COHORT_WEEKS} AND n_points >= {MIN_SERIES_POINTS}"
    )
    return (
        _unpivot_metrics(cohort_weeks)
        .filter(predicate)
        .select(*SERIES_KEYS, "ds", "y", "n_students", "cohort_name")
    )


def skipped_series(cohort_weeks: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the series ``clean_series`` excludes, with their ``n_points``; a null ``metric`` means a whole cohort."""
    counts = cohort_weeks.groupBy("cohort_id").agg(
        F.count("*").alias("n_weeks"),
        *(F.count_if(F.col(metric) > 0).alias(metric) for metric in METRICS),
    )
    cohort_counts = cohorts.select("cohort_id").join(counts, "cohort_id", "left")
    too_few_weeks = zero_if_null("n_weeks") < MIN_COHORT_WEEKS
    skipped_cohorts = cohort_counts.filter(too_few_weeks).select(
        "cohort_id", zero_if_null("n_weeks").alias("n_points")
    )
    series_counts = cohort_counts.filter(~too_few_weeks).unpivot(
        "cohort_id", list(METRICS), "metric", "n_points"
    )
    return series_counts.filter(F.col("n_points") < MIN_SERIES_POINTS).unionByName(
        skipped_cohorts, allowMissingColumns=True
    )
