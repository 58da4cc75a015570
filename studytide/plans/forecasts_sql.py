"""DuckDB reference queries for the ``forecasts`` plans that do not use a seasonal model."""

_METRICS = """avg(login_count) AS avg_logins, avg(total_time_min) AS avg_time_min,
    avg(quiz_pass_rate) AS avg_quiz_pass_rate, median(dropout_risk_score::DOUBLE) AS dropout_risk_p50"""

PLATFORM_HISTORY = f"SELECT week_start, count(*) AS n_students, {_METRICS} FROM weekly_features GROUP BY 1"


def build_series_sql(weekly_table: str) -> str:
    """Build the query for cleaned cohort time series from ``weekly_table``; ``x`` is ``ds`` as a day offset."""
    return f"""
    SELECT *, ds - DATE '2024-01-01' AS x FROM (
        SELECT cohort_id, ds, n_students, cohort_name,
            unnest(['avg_logins', 'avg_time_min', 'avg_quiz_pass_rate', 'dropout_risk_p50']) AS metric,
            unnest([avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50]) AS y
        FROM (
            SELECT cohort_id, name AS cohort_name, week_start AS ds, count(*) AS n_students, {_METRICS}
            FROM {weekly_table} JOIN students USING (student_id) JOIN cohorts USING (cohort_id)
            WHERE dropout_risk_score IS NOT NULL GROUP BY 1, 2, 3
            QUALIFY count(*) OVER (PARTITION BY cohort_id) >= 8
        )
    ) WHERE y > 0 QUALIFY count(*) OVER (PARTITION BY cohort_id, metric) >= 6"""


def build_linear_forecast_sql(weekly_table: str) -> str:
    return f"""
    WITH series AS ({build_series_sql(weekly_table)}), lines AS (
        SELECT cohort_id, metric, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM series GROUP BY ALL
    ), fits AS (
        SELECT cohort_id, metric, cohort_name, slope, intercept, list(ds) AS past, max(ds) AS last_ds,
            1.2816 * sqrt(avg((y - intercept - slope * x) ** 2)) AS band
        FROM series JOIN lines USING (cohort_id, metric) GROUP BY ALL
    )
    SELECT cohort_id, metric, ds, cohort_name, ds > last_ds AS is_future,
        intercept + slope * (ds - DATE '2024-01-01') AS yhat,
        yhat - band AS yhat_lower, yhat + band AS yhat_upper
    FROM (
        SELECT *, unnest(past || [last_ds + 7, last_ds + 14, last_ds + 21, last_ds + 28]) AS ds FROM fits
    )"""


METRIC_SERIES = f"SELECT cohort_id, metric, ds, y, n_students FROM ({build_series_sql('weekly_features')})"

LINEAR_FORECAST = build_linear_forecast_sql("weekly_features")

LINEAR_BACKTEST = f"""
WITH series AS ({build_series_sql("weekly_features")}), cutoffs AS (
    SELECT cohort_id, metric,
        unnest(generate_series(max(x) - 28, min(x) + 7 * greatest(12, count(*) // 2), -28)) AS cutoff
    FROM series GROUP BY cohort_id, metric HAVING count(*) >= 12
), lines AS (
    SELECT cohort_id, metric, cutoff, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM series JOIN cutoffs USING (cohort_id, metric) WHERE x <= cutoff GROUP BY ALL HAVING count(*) >= 2
)
SELECT cohort_id, metric, count(DISTINCT cutoff) AS n_folds, count(*) AS n_tested, avg(miss) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(miss / y) AS mape
FROM (
    SELECT *, abs(y - intercept - slope * x) AS miss
    FROM series JOIN lines USING (cohort_id, metric) WHERE x > cutoff AND x <= cutoff + 28
) GROUP BY ALL"""

CHART_SERIES = f"""
WITH history AS (
    SELECT cohort_id, 'history' AS kind, week_start AS ds, avg(login_count) AS value
    FROM weekly_features JOIN students USING (student_id) JOIN cohorts USING (cohort_id) GROUP BY 1, 3
), future AS (
    SELECT cohort_id, 'forecast', ds, yhat FROM ({LINEAR_FORECAST}) WHERE is_future AND metric = 'avg_logins'
)
SELECT * FROM history UNION ALL SELECT * FROM future UNION ALL
SELECT cohort_id, 'anchor', ds, value FROM history SEMI JOIN future USING (cohort_id)
QUALIFY ds = max(ds) OVER (PARTITION BY cohort_id)"""

OBSERVED_METRICS = """
FROM (
    SELECT cohort_id, week_start AS ds, avg(login_count) AS avg_logins, avg(total_time_min) AS avg_time_min,
        avg(quiz_pass_rate) AS avg_quiz_pass_rate, median(dropout_risk_score::DOUBLE) AS dropout_risk_p50
    FROM weekly_features JOIN students USING (student_id) JOIN cohorts USING (cohort_id) GROUP BY ALL
) UNPIVOT INCLUDE NULLS (observed FOR metric IN (avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50))"""
