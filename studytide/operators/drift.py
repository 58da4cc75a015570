"""Detect feature drift from the earliest weeks using the two-sample Kolmogorov-Smirnov (KS) test."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import BEHAVIOUR_FEATURES, MEASURES, TRENDS
from studytide.functions.dates import week_label
from studytide.functions.numeric import (
    FIXED_POINT_SCALE,
    clip,
    zero_if_null,
    safe_divide,
    round_ratio,
    to_fixed_point,
)
from studytide.kernels import kolmogorov
from studytide.operators.features import trends_for_week, with_trends
from studytide.operators.histograms import build_histograms, running_totals
from studytide.operators.weekly import distinct_weeks
from studytide.session import checkpoint, create_small_df

BASELINE_WEEKS = 8
# Maximum size of either sample for computing an exact p-value.
MAX_EXACT_VALUES = 10_000
MIN_VALUES = 5
# The Kolmogorov distribution's critical value at the 5% level.
KS_CRITICAL_VALUE = 1.3581
# With large samples even a tiny shift is significant, so alerts are based on effect size (the KS statistic).
ALERT_SCORE = 0.15
# Values are compared in fixed point (millionths); running totals use buckets one whole unit wide.
_FIXED_POINT_SCALE = 10**6
# Number of baseline quantile bins in the approximate test; its error is below 1.5 / APPROX_QUANTILE_BINS.
APPROX_QUANTILE_BINS = 128


class DriftPeriods(NamedTuple):
    """A table's sorted weeks, split into baseline and later weeks."""

    baseline: list[date]
    later: list[date]

    @property
    def latest(self) -> date | None:
        return max(self.baseline + self.later, default=None)


def split_periods(
    weekly: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DriftPeriods:
    """Split the weeks that have data, using the first ``baseline_weeks`` as the baseline."""
    weeks = distinct_weeks(weekly)
    return DriftPeriods(weeks[:baseline_weeks], weeks[baseline_weeks:])


def monitored_rows(weekly: DataFrame, students: DataFrame) -> DataFrame:
    """Return the weekly rows of known students, adding trend columns if they are missing."""
    features_df = weekly if _has_trends(weekly) else with_trends(weekly)
    return features_df.join(students.select("student_id"), "student_id")


def select_comparison_rows(
    weekly: DataFrame, students: DataFrame, baseline: Sequence[date], week: date | None
) -> DataFrame:
    """Return ``monitored_rows`` for ``baseline`` (the earliest weeks) and ``week``. Other weeks may be included."""
    if baseline and week > baseline[-1] and not _has_trends(weekly):
        baseline_df = with_trends(weekly.filter(F.col("week_start") <= baseline[-1]))
        weekly = baseline_df.unionByName(trends_for_week(weekly, week))
    return monitored_rows(weekly, students)


def drift_for_week(
    df: DataFrame,
    baseline: Sequence[date],
    week: date | None,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
) -> DataFrame:
    """Test each feature for drift between the ``baseline`` weeks and ``week``, using the exact KS statistic."""
    week_start = F.lit(week).cast("date")
    sample_flags = {
        "baseline": F.col("week_start").isin(list(baseline)),
        "current": F.col("week_start") == week_start,
    }
    samples = df.filter(sample_flags["baseline"] | sample_flags["current"]).withColumns(
        sample_flags
    )
    samples = samples.unionByName(
        _placeholder_rows(df, [week]), allowMissingColumns=True
    )
    histogram = build_histograms(
        samples,
        [],
        _to_fixed_point(features),
        "feature",
        {name: F.col(name) for name in sample_flags},
    )
    cumulative_counts = running_totals(
        histogram, ["feature"], list(sample_flags), _FIXED_POINT_SCALE
    )
    return _evaluate_ks_tests(cumulative_counts.withColumn("week_start", week_start))


def drift_by_week(
    df: DataFrame, periods: DriftPeriods, features: Sequence[str] = BEHAVIOUR_FEATURES
) -> DataFrame:
    """Test each feature for drift in every week after the baseline, using the exact KS statistic."""
    return _compare_to_baseline(
        df, periods, _to_fixed_point(features), _FIXED_POINT_SCALE
    )


def approx_drift_by_week(
    df: DataFrame, periods: DriftPeriods, features: Sequence[str] = MEASURES
) -> DataFrame:
    """Approximate ``drift_by_week`` to within 0.012, shuffling only a few hundred counts per week and feature.

    Values are bucketed at the baseline's quantiles. Each split point gets its own bucket, so
    frequent values are compared exactly.
    """
    features_df = df.select(
        "week_start", *(F.col(name).cast("double") for name in features)
    )
    probabilities = ", ".join(
        str(step / APPROX_QUANTILE_BINS) for step in range(APPROX_QUANTILE_BINS + 1)
    )
    quantile_exprs = (
        f"percentile_approx(`{name}`, array({probabilities}), {8 * APPROX_QUANTILE_BINS})"
        for name in features
    )
    baseline_quantiles = (
        features_df.filter(F.col("week_start").isin(periods.baseline))
        .selectExpr(*quantile_exprs)
        .first()
    )
    feature_splits = [
        {
            split
            for q in quantiles or [0.0]
            for split in (q, math.nextafter(q, math.inf))
        }
        for quantiles in baseline_quantiles
    ]
    bucket_cols = {name: f"{name}_cell" for name in features}
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *sorted(splits), math.inf] for splits in feature_splits
        ],
        inputCols=list(bucket_cols),
        outputCols=list(bucket_cols.values()),
    )
    feature_exprs = {
        name: F.col(bucket_col) for name, bucket_col in bucket_cols.items()
    }
    return _compare_to_baseline(
        bucketizer.transform(features_df), periods, feature_exprs, band_width=None
    )


def summarise_drift(ks_results: DataFrame) -> DataFrame:
    """Aggregate per-feature test results into one monitoring record per week."""

    def collect_flagged_features(flag_col: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(flag_col), F.col("feature"))))

    n_drifted = F.count_if("drift_detected")
    return ks_results.groupBy("week_start").agg(
        n_drifted.cast("int").alias("n_drift"),
        round_ratio(100 * n_drifted, F.count("*"), 1).alias("pct_drift"),
        round_ratio(
            F.sum(to_fixed_point("drift_score")), F.count("*") * FIXED_POINT_SCALE, 4
        ).alias("mean_score"),
        collect_flagged_features("drift_detected").alias("drifted"),
        collect_flagged_features("alerted").alias("alerted"),
    )


def kolmogorov_p_value(statistic: Column) -> Column:
    """Compute the asymptotic p-value of a scaled KS statistic."""
    terms = F.transform(
        F.sequence(F.lit(1), F.lit(40)),
        lambda k: F.pow(-1.0, k - 1) * F.exp(-2 * F.pow(k * statistic, 2)),
    )
    series = 2 * F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    # Below 0.2 the series converges slowly, and the p-value is 1 to twelve decimal places.
    return F.when(statistic < 0.2, 1.0).otherwise(clip(series, 0, 1))


def _exact_p_value(scaled_distance: Column) -> Column:
    """Compute the exact p-value of a KS distance scaled by both sample sizes; null for large samples."""

    @F.arrow_udf("double")
    def compute_p_values(
        baseline_sizes: pa.Array, current_sizes: pa.Array, distances: pa.Array
    ) -> pa.Array:
        test_args = zip(
            baseline_sizes.to_pylist(),
            current_sizes.to_pylist(),
            distances.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                None if None in args else kolmogorov.exact_p_value(*args)
                for args in test_args
            ],
            pa.float64(),
        )

    return compute_p_values(
        "n_baseline",
        "n_current",
        F.when(
            F.greatest("n_baseline", "n_current") <= MAX_EXACT_VALUES, scaled_distance
        ),
    )


def with_exact_p_values(ks_results: DataFrame) -> DataFrame:
    """Replace ``p_value`` with the exact value for small samples. Drift detection still uses the asymptotic one."""
    return ks_results.withColumn(
        "p_value", F.coalesce(_exact_p_value(F.col("gap")), "p_value")
    )


def _has_trends(weekly: DataFrame) -> bool:
    return set(TRENDS) <= set(weekly.columns)


def _to_fixed_point(features: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.expr(f"rint(double(`{name}`) * {_FIXED_POINT_SCALE})")
        for name in features
    }


def _placeholder_rows(df: DataFrame, weeks: Sequence[date | None]) -> DataFrame:
    """Create a placeholder row per week so that weeks without data still appear in the output."""
    return create_small_df(
        df.sparkSession, [(week,) for week in weeks], "week_start date"
    )


def _compare_to_baseline(
    df: DataFrame,
    periods: DriftPeriods,
    feature_exprs: Mapping[str, Column],
    band_width: float | None,
) -> DataFrame:
    """Compare each later week with the baseline CDF, which is computed once and joined on the week's values.

    This is sufficient because the largest CDF difference occurs at or just below one of those values.
    """
    padded_df = df.unionByName(
        _placeholder_rows(df, periods.later), allowMissingColumns=True
    )
    counts = checkpoint(
        build_histograms(
            padded_df,
            ["week_start"],
            feature_exprs,
            "feature",
            {"current": F.lit(True)},
        )
    )
    in_baseline = F.col("week_start").isin(periods.baseline)
    baseline_counts = counts.groupBy("feature", "value").agg(
        zero_if_null(F.sum(F.when(in_baseline, F.col("current")))).alias("baseline")
    )
    baseline = running_totals(baseline_counts, ["feature"], ["baseline"], band_width)
    current = running_totals(
        counts.filter(~in_baseline), ["feature", "week_start"], ["current"], band_width
    )
    return _evaluate_ks_tests(current.join(baseline, ["feature", "value"]))


def _evaluate_ks_tests(cumulative_counts: DataFrame) -> DataFrame:
    """Evaluate the KS test for each week and feature from both samples' cumulative counts."""

    def scaled_cdf_distance(baseline: Column, current: Column) -> Column:
        # Scale the difference between the empirical CDFs by both sample sizes to keep it integer-valued.
        n = F.col("baseline_total").cast("double")
        m = F.col("current_total").cast("double")
        return F.abs(baseline * m - current * n)

    exclusive_counts = F.col("baseline_below"), F.col("current_below")
    inclusive_counts = exclusive_counts[0] + F.col("baseline"), exclusive_counts[
        1
    ] + F.col("current")
    max_distances = cumulative_counts.groupBy("week_start", "feature").agg(
        F.max("baseline_total").alias("n_baseline"),
        F.max("current_total").alias("n_current"),
        F.max(
            F.greatest(
                scaled_cdf_distance(*exclusive_counts),
                scaled_cdf_distance(*inclusive_counts),
            )
        ).alias("gap"),
    )
    n = F.col("n_baseline").cast("double")
    m = F.col("n_current").cast("double")
    scaled_distance = F.when(F.least(n, m) >= MIN_VALUES, F.col("gap"))
    score = zero_if_null(round_ratio(scaled_distance, n * m, 4))
    statistic = zero_if_null(safe_divide(scaled_distance, F.sqrt(n * m * (n + m))))
    result_cols = {
        "week_label": week_label("week_start"),
        "drift_score": score,
        "drift_detected": statistic > KS_CRITICAL_VALUE,
        "alerted": score > ALERT_SCORE,
        "p_value": kolmogorov_p_value(statistic),
        "gap": scaled_distance,
    }
    return max_distances.withColumns(result_cols)
