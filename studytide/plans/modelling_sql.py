"""DuckDB reference queries for the ``modelling`` plans that do not use a fitted tree model."""

from studytide.plans.common_sql import (
    FEATURE_COLUMNS,
    DROPOUT_CONDITION,
    STORED_FEATURES,
    render_per_column,
    round_half_even,
)

TEMPORAL_SPLIT = """
SELECT student_id, week_start, position,
    CASE WHEN position <= floor(0.7 * n) THEN 'train' WHEN position <= floor(0.85 * n) THEN 'validation'
        ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (ORDER BY week_start, student_id) AS position, count(*) OVER () AS n
    FROM weekly_features
)"""

CLASS_BALANCE = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
    count(*) FILTER ({DROPOUT_CONDITION}) AS n_positive, min(week_start) AS first_week, max(week_start) AS last_week,
    n_positive / n_rows AS label_rate, (n_rows - n_positive) / greatest(n_positive, 1) AS positive_weight
FROM ({TEMPORAL_SPLIT}) LEFT JOIN students USING (student_id) GROUP BY split"""

_IMPUTE_EXPR = "coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM matrix WHERE split <> 'test'), 0) AS @"
_SCALE_EXPR = """(@ - (SELECT avg(@) FROM filled WHERE split <> 'test'))
    / (SELECT if(stddev_pop(@) > 1e-12, stddev_pop(@), 1) FROM filled WHERE split <> 'test') AS @"""
SCALED_FEATURES = f"""
WITH matrix AS MATERIALIZED (
    SELECT * FROM ({STORED_FEATURES}) JOIN ({TEMPORAL_SPLIT}) USING (student_id, week_start)
), filled AS MATERIALIZED (
    SELECT student_id, week_start, split, {render_per_column(FEATURE_COLUMNS, _IMPUTE_EXPR)} FROM matrix
)
SELECT student_id, week_start, {render_per_column(FEATURE_COLUMNS, _SCALE_EXPR)} FROM filled"""


def _build_curve_sql(version_expr: str) -> str:
    return f"""
    SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
        sum(pos) OVER whole::BIGINT AS positives, sum(neg) OVER whole::BIGINT AS negatives
    FROM (
        SELECT {version_expr} AS model_version, dropout_prob AS threshold,
            count(*) FILTER (status = 'dropped_out') AS pos, count(*) - pos AS neg
        FROM predictions JOIN students USING (student_id) GROUP BY 1, 2
    ) WINDOW whole AS (PARTITION BY model_version), down AS (whole ORDER BY threshold DESC)"""


_VERSION_CURVES = _build_curve_sql("coalesce(model_version, 'local')")

RANKING_QUALITY = f"""
SELECT model_version, positives + negatives AS n, positives AS n_positive,
    {round_half_even("sum(pos * (2 * (negatives - fp) + neg))", "2 * positives * negatives", 4)} AS roc_auc,
    round_even(round(1e4 * sum(pos * tp / (tp + fp)) / nullif(positives, 0), 8), 0) / 1e4 AS pr_auc
FROM ({_VERSION_CURVES}) GROUP BY model_version, positives, negatives"""

PRECISION_RECALL_SWEEP = f"""
SELECT threshold, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(positives, 0) AS recall,
    threshold IS NOT DISTINCT FROM min(if(tp >= fp, threshold, NULL)) OVER () AS is_chosen
FROM ({_build_curve_sql("'all'")})"""

THRESHOLD_REPORT = f"""
WITH chosen AS (
    SELECT *, coalesce(min(if(tp >= fp, threshold, NULL)) OVER (PARTITION BY model_version), 0.5) AS cut
    FROM ({_VERSION_CURVES})
), counts AS (
    SELECT model_version, cut,
        sum(if(threshold >= cut, pos, 0))::BIGINT AS tp, sum(if(threshold >= cut, neg, 0))::BIGINT AS fp,
        sum(if(threshold < cut, neg, 0))::BIGINT AS tn, sum(if(threshold < cut, pos, 0))::BIGINT AS fn
    FROM chosen GROUP BY ALL
)
SELECT model_version, cut AS threshold, tp, fp, tn, fn,
    coalesce({round_half_even("tp", "tp + fp", 4)}, 0) AS "precision",
    coalesce({round_half_even("tp", "tp + fn", 4)}, 0) AS recall,
    coalesce({round_half_even("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1,
    coalesce({round_half_even("tn", "tn + fp", 4)}, 0) AS specificity
FROM counts"""
