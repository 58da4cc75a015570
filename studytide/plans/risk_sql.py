"""DuckDB SQL equivalents of the ``risk`` pipelines that do not need a trained tree model."""

from studytide.plans.common_sql import LATEST_PREDICTIONS, alerts_sql, truncate_to_week

RELABELLED_PREDICTIONS = """
SELECT prediction_id, student_id, dropout_prob, risk_label AS stored_label, level AS risk_label,
    level IS DISTINCT FROM stored_label AS changed
FROM (
    SELECT *, CASE WHEN dropout_prob < 0.2 THEN 'low' WHEN dropout_prob < 0.5 THEN 'medium'
        WHEN dropout_prob < 0.75 THEN 'high' ELSE 'critical' END AS level
    FROM predictions
)"""

_PREDICTION_WEEK = truncate_to_week("predicted_at")
LAST_WEEK_ALERTS = alerts_sql(
    f"(SELECT * FROM predictions QUALIFY {_PREDICTION_WEEK} = max({_PREDICTION_WEEK}) OVER ())"
)

UPDATED_WEEKLY_RISK = f"""
SELECT student_id, week_start, coalesce(dropout_prob, dropout_risk_score) AS dropout_risk_score,
    dropout_prob IS NOT NULL AS updated
FROM weekly_features LEFT JOIN (
    SELECT student_id, {_PREDICTION_WEEK} AS week_start,
        last(dropout_prob ORDER BY predicted_at, prediction_id) AS dropout_prob
    FROM predictions GROUP BY ALL
) USING (student_id, week_start)"""

RISK_DISTRIBUTION = f"""
SELECT risk_label, count(student_id) AS n_students,
    count(student_id) / nullif(sum(count(student_id)) OVER (), 0) AS share
FROM (SELECT unnest(['low', 'medium', 'high', 'critical']) AS risk_label)
LEFT JOIN (SELECT * FROM ({LATEST_PREDICTIONS}) SEMI JOIN students USING (student_id)) USING (risk_label)
GROUP BY risk_label"""
