"""DuckDB reference queries for the ``monitoring`` plans."""

from studytide.plans.common_sql import (
    DROPOUT_CONDITION,
    TREND_COLUMNS,
    LATEST_PREDICTIONS,
    MEASURE_COLUMNS,
    render_per_column,
    round_half_even,
    trends_sql,
)

_FEATURES = f"{MEASURE_COLUMNS}, {TREND_COLUMNS}"
_MONITORED_ROWS = f"SELECT * FROM ({trends_sql('weekly_features')}) SEMI JOIN students USING (student_id)"
_WEEKS = "SELECT DISTINCT week_start FROM weekly_features ORDER BY week_start"
_LAST_WEEK = "SELECT max(week_start) AS week_start FROM weekly_features"


def _build_drift_sql(source_sql: str, weeks_sql: str, features: str = _FEATURES) -> str:
    """Build a two-sample Kolmogorov-Smirnov query comparing each week in ``weeks_sql`` with the baseline."""
    feature_name_expr = f"unnest([{render_per_column(features, repr('@'))}])"
    return f"""
    WITH observed AS (
        SELECT week_start, {feature_name_expr} AS feature, unnest([{render_per_column(features, "round(@::DOUBLE, 6)")}]) AS value
        FROM ({source_sql})
    ), tests AS (SELECT week_start, {feature_name_expr} AS feature FROM ({weeks_sql})), sides AS (
        SELECT tests.week_start, feature, value, 1 AS a, 0 AS b FROM tests JOIN observed USING (feature)
        WHERE observed.week_start IN ({_WEEKS} LIMIT 8)
        UNION ALL
        SELECT week_start, feature, value, 0, 1 FROM tests JOIN observed USING (week_start, feature)
    ), steps AS (
        SELECT week_start, feature, sum(a) OVER whole AS n, sum(b) OVER whole AS m,
            abs(sum(a) OVER up * sum(b) OVER whole - sum(b) OVER up * sum(a) OVER whole) AS gap
        FROM sides WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY week_start, feature), up AS (whole ORDER BY value)
    ), widest AS (
        SELECT week_start, feature, coalesce(max(n), 0)::BIGINT AS n, coalesce(max(m), 0)::BIGINT AS m,
            max(if(n >= 5 AND m >= 5, gap, 0)) AS gap
        FROM tests LEFT JOIN steps USING (week_start, feature) GROUP BY ALL
    )
    SELECT week_start, feature, strftime(week_start, '%Y-W%V') AS week_label, n AS n_baseline, m AS n_current,
        if(gap > 0, {round_half_even("gap", "n * m", 4)}, 0) AS drift_score,
        gap > 0 AND gap / (n * m) * sqrt(n * m / (n + m)) > 1.3581 AS drift_detected,
        drift_score > 0.15 AS alerted
    FROM widest"""


_LATEST_WEEK_DRIFT = _build_drift_sql(_MONITORED_ROWS, _LAST_WEEK)
_COMPLETE_ROWS = (
    f"{_MONITORED_ROWS} WHERE {render_per_column(_FEATURES, '@ IS NOT NULL', ' AND ')}"
)

LATEST_DRIFT = f"SELECT * EXCLUDE (week_start) FROM ({_LATEST_WEEK_DRIFT})"

DRIFT_SUMMARY = f"""
SELECT week_start, count(*) FILTER (drift_detected)::INT AS n_drift,
    {round_half_even("100 * n_drift", "17", 1)} AS pct_drift,
    {round_half_even("sum(drift_score::DECIMAL(9, 4))", "17", 4)} AS mean_score,
    coalesce(list(feature ORDER BY feature) FILTER (drift_detected), []) AS drifted,
    coalesce(list(feature ORDER BY feature) FILTER (alerted), []) AS alerted
FROM ({_LATEST_WEEK_DRIFT}) GROUP BY week_start"""

COMPLETE_ROW_DRIFT = f"""
SELECT * EXCLUDE (week_start, week_label, alerted) FROM ({_build_drift_sql(_COMPLETE_ROWS, _LAST_WEEK)})"""

DRIFT_HISTORY = f"SELECT * EXCLUDE (n_baseline, n_current) FROM ({_build_drift_sql(_MONITORED_ROWS, f'{_WEEKS} OFFSET 8')})"

EXACT_MEASURE_DRIFT = f"""
SELECT week_start, feature AS measure, n_baseline, n_current, drift_score
FROM ({_build_drift_sql("SELECT * FROM weekly_features", f"{_WEEKS} OFFSET 8", MEASURE_COLUMNS)})"""

_SCHOLARSHIP_GROUP = (
    "CASE scholarship WHEN true THEN 'True' WHEN false THEN 'False' END"
)

GROUP_METRICS = f"""
WITH examined AS (
    SELECT dropout_prob, dropout_prob >= 0.5 AS flagged, {DROPOUT_CONDITION} AS positive,
        unnest(['gender', 'age_group', 'scholarship']) AS attribute,
        unnest([gender, CASE WHEN age < 1 THEN NULL WHEN age <= 21 THEN '≤21' WHEN age <= 25 THEN '22-25'
            WHEN age <= 30 THEN '26-30' WHEN age <= 99 THEN '30+' END, {_SCHOLARSHIP_GROUP}]) AS group_value
    FROM (SELECT * FROM predictions QUALIFY predicted_at = max(predicted_at) OVER (PARTITION BY student_id))
    JOIN students USING (student_id) JOIN weekly_features USING (student_id)
    WHERE week_start = (SELECT max(week_start) FROM weekly_features)
)
SELECT *, {round_half_even("tp", "tp + fn", 4)} AS tpr, {round_half_even("fp", "fp + tn", 4)} AS fpr,
    {round_half_even("fn", "tp + fn", 4)} AS fnr
FROM (
    SELECT attribute, group_value, count(*) AS n, {round_half_even("sum(dropout_prob)", "count(*)", 4)} AS avg_prob,
        count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
        count(*) FILTER (NOT flagged AND NOT positive) AS tn, count(*) FILTER (NOT flagged AND positive) AS fn
    FROM examined WHERE group_value IS NOT NULL GROUP BY ALL
)"""

FAIRNESS_VIOLATIONS = f"""
SELECT attribute, metric, (max(figure::DECIMAL(9, 4)) - min(figure::DECIMAL(9, 4)))::DOUBLE AS gap,
    list(struct_pack(group_value, figure) ORDER BY group_value) AS details
FROM (
    SELECT attribute, group_value, unnest([avg_prob, fpr, tpr]) AS figure,
        unnest(['Demographic Parity', 'Predictive Equality (FPR)', 'Equal Opportunity (TPR)']) AS metric
    FROM ({GROUP_METRICS})
) GROUP BY attribute, metric HAVING gap > 0.10005"""

RISK_BY_GROUP = f"""
SELECT attribute, group_value, count(dropout_prob) AS n, avg(dropout_prob) AS avg_prob
FROM (
    SELECT dropout_prob, unnest(['gender', 'scholarship']) AS attribute,
        unnest([gender, {_SCHOLARSHIP_GROUP}]) AS group_value
    FROM students LEFT JOIN ({LATEST_PREDICTIONS}) USING (student_id)
) WHERE group_value IS NOT NULL GROUP BY ALL"""
