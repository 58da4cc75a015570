"""Exact classification metrics for any number of models, computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import DEFAULT_MODEL_VERSION, LABEL
from studytide.functions.numeric import (
    zero_if_null,
    safe_divide,
    round_ratio,
    round_double,
)
from studytide.functions.risk import DEFAULT_THRESHOLD, dropped_out
from studytide.operators.histograms import running_totals

# A false negative costs more than a false positive, so recall is maximised subject to this precision.
MIN_PRECISION = 0.5
# Unrounded scores may all be distinct, so cumulative counts are computed in buckets of this width.
RAW_SCORE_BUCKET_WIDTH = 1e-4


def with_outcomes(predictions: DataFrame, students: DataFrame) -> DataFrame:
    """Join stored predictions to each student's dropout label, dropping those of unknown students."""
    outcomes = students.select("student_id", dropped_out().cast("int").alias(LABEL))
    version = F.coalesce("model_version", F.lit(DEFAULT_MODEL_VERSION)).alias(
        "model_version"
    )
    return predictions.select(
        "prediction_id", "student_id", version, "dropout_prob"
    ).join(outcomes, "student_id")


def _cumulative_class_counts(
    scored: DataFrame, keys: Sequence[str], band_width: float | None
) -> DataFrame:
    histogram = scored.groupBy(*keys, F.col("dropout_prob").alias("value")).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    return running_totals(histogram, keys, ["positives", "negatives"], band_width)


def _roc_auc() -> Column:
    # Pair counts are doubled so that ties (half a pair each) stay integral. Decimal avoids 64-bit overflow.
    concordant_pairs = F.col("positives").cast("decimal(19,0)") * (
        2 * F.col("negatives_below") + F.col("negatives")
    )
    return safe_divide(
        F.sum(concordant_pairs), 2.0 * F.sum("positives") * F.sum("negatives")
    ).alias("roc_auc")


def roc_auc_by_key(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` per key from unrounded scores; null unless both classes are present."""
    return (
        _cumulative_class_counts(scored, keys, RAW_SCORE_BUCKET_WIDTH)
        .groupBy(*keys)
        .agg(_roc_auc())
    )


def sweep_thresholds(
    scored: DataFrame, keys: Sequence[str] = (), band_width: float | None = None
) -> DataFrame:
    """Compute ``tp``, ``fp``, precision and recall using each distinct ``dropout_prob`` as the ``threshold``."""
    tp = F.col("positives_total") - F.col("positives_below")
    fp = F.col("negatives_total") - F.col("negatives_below")
    metrics = {
        "tp": tp,
        "fp": fp,
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, "positives_total"),
    }
    return (
        _cumulative_class_counts(scored, keys, band_width)
        .withColumnRenamed("value", "threshold")
        .withColumns(metrics)
    )


def precision_recall_curve(
    scored: DataFrame, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Build the curve for stored scores, flagging the threshold that maximises recall at ``min_precision``.

    Stored scores have four decimals, so the curve has at most 10,001 thresholds regardless of input size.
    """
    eligible_threshold = F.when(F.col("precision") >= min_precision, F.col("threshold"))
    is_chosen = F.col("threshold").eqNullSafe(
        F.min(eligible_threshold).over(Window.orderBy("threshold"))
    )
    return sweep_thresholds(scored).select(
        "threshold", "tp", "fp", "precision", "recall", is_chosen.alias("is_chosen")
    )


def evaluate(
    scored: DataFrame,
    keys: Sequence[str] = (),
    band_width: float | None = None,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Compute unrounded ROC AUC and average precision per key, plus a threshold and its confusion matrix.

    The threshold is the lowest score whose precision reaches ``min_precision``, falling back to 0.5.
    """
    meets_min_precision = F.col("precision") >= min_precision

    def count_at_threshold(cumulative_col: str, count_col: str) -> Column:
        default_count = F.sum(
            F.when(F.col("threshold") >= DEFAULT_THRESHOLD, F.col(count_col))
        )
        return F.coalesce(
            F.max(F.when(meets_min_precision, F.col(cumulative_col))),
            default_count,
            F.lit(0),
        ).alias(cumulative_col)

    totals = (
        sweep_thresholds(scored, keys, band_width)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum("positives")).alias("n_positive"),
            zero_if_null(F.sum("negatives")).alias("n_negative"),
            _roc_auc(),
            F.sum(F.col("positives") * F.col("precision")).alias("precisions"),
            F.min(F.when(meets_min_precision, F.col("threshold").cast("double"))).alias(
                "threshold"
            ),
            count_at_threshold("tp", "positives"),
            count_at_threshold("fp", "negatives"),
        )
    )
    positives, negatives, tp, fp = map(F.col, ("n_positive", "n_negative", "tp", "fp"))
    rates = {
        "precision": (tp, tp + fp),
        "recall": (tp, positives),
        "f1": (2 * tp, tp + fp + positives),
        "specificity": (negatives - fp, negatives),
    }
    return totals.select(
        *keys,
        (positives + negatives).alias("n"),
        "n_positive",
        "roc_auc",
        safe_divide("precisions", positives).alias("pr_auc"),
        F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        "tp",
        "fp",
        (negatives - fp).alias("tn"),
        (positives - tp).alias("fn"),
        *(
            zero_if_null(round_ratio(*fraction, 4)).alias(name)
            for name, fraction in rates.items()
        ),
    )


def evaluate_versions(predictions: DataFrame, students: DataFrame) -> DataFrame:
    """Run ``evaluate`` per model version in the prediction history, rounding to the stored four decimals."""
    report = evaluate(with_outcomes(predictions, students), ["model_version"])
    rounded_aucs = {name: round_double(name, 4) for name in ("roc_auc", "pr_auc")}
    return report.withColumns(
        rounded_aucs | {"threshold": F.col("threshold").cast("decimal(5,4)")}
    )
