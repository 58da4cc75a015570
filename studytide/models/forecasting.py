"""Linear and seasonal forecasts and backtests for all cohort time series."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.numeric import exact_mean
from studytide.kernels import seasonal
from studytide.operators.cohorts import MEAN_METRICS
from studytide.operators.series import SERIES_KEYS
from studytide.session import repartition_for_compute

HORIZON_WEEKS = 4
# Z-score for a two-sided 80% prediction interval under a normal distribution.
INTERVAL_Z_SCORE = 1.2816
# Prior scales per metric: (trend flexibility, yearly seasonality strength).
PRIOR_SCALES = {
    "avg_logins": (0.05, 10.0),
    "avg_time_min": (0.05, 10.0),
    "avg_quiz_pass_rate": (0.01, 5.0),
    "dropout_risk_p50": (0.10, 10.0),
}


def _point() -> Column:
    return F.struct(F.unix_date("ds").alias("day"), "y")


def _build_timelines(
    series_df: DataFrame, horizon: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per series with its sorted ``points`` and a ``timeline`` extended by ``horizon`` weeks."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one week.")
    future_sql = f"""transform(sequence(1, {horizon}), week ->
        named_struct('day', element_at(points, -1).day + 7 * week, 'y', double(NULL)))"""
    points = F.sort_array(F.collect_list(_point())).alias("points")
    per_series_df = series_df.groupBy(*SERIES_KEYS, "cohort_name").agg(
        points, *extra_aggs
    )
    return per_series_df.withColumn("timeline", F.concat("points", F.expr(future_sql)))


def _with_prediction_interval(
    points_df: DataFrame, yhat: Column, stddev: Column
) -> DataFrame:
    return points_df.select(
        *SERIES_KEYS,
        F.date_from_unix_date("day").alias("ds"),
        "cohort_name",
        F.col("y").isNull().alias("is_future"),
        "y",
        yhat.alias("yhat"),
        (yhat - INTERVAL_Z_SCORE * stddev).alias("yhat_lower"),
        (yhat + INTERVAL_Z_SCORE * stddev).alias("yhat_upper"),
    )


def linear_forecast(series_df: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Return each series' least-squares fit and ``horizon``-week forecast, with an 80% prediction interval."""
    coefficients = (
        F.expr(f"regr_{coef}(y, unix_date(ds)) AS {coef}")
        for coef in ("slope", "intercept")
    )
    rss_sql = "aggregate(points, 0D, (total, p) -> total + pow(p.y - intercept - slope * p.day, 2))"
    fitted_df = _build_timelines(series_df, horizon, *coefficients).selectExpr(
        "*", f"sqrt({rss_sql} / size(points)) AS deviation"
    )
    points_df = fitted_df.select(
        *SERIES_KEYS,
        "cohort_name",
        "slope",
        "intercept",
        "deviation",
        F.inline("timeline"),
    )
    return _with_prediction_interval(
        points_df, F.expr("intercept + slope * day"), F.col("deviation")
    )


def _seasonal_predictions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fit each row's ``points`` and return ``yhat`` and ``deviation`` for every day in its ``timeline``."""
    priors = PRIOR_SCALES

    @F.arrow_udf("struct<yhat: array<double>, deviation: array<double>>")
    def fit(
        metrics: pa.Array, days: pa.Array, values: pa.Array, target_days: pa.Array
    ) -> pa.Array:
        predictions = [
            seasonal.fit_predict(
                *(array.values.to_numpy() for array in arrays), *priors[metric.as_py()]
            )
            for metric, *arrays in zip(metrics, days, values, target_days, strict=True)
        ]
        return pa.StructArray.from_arrays(
            map(pa.array, zip(*predictions, strict=True)), ["yhat", "deviation"]
        )

    fitted_df = repartition_for_compute(df, *keys).withColumn(
        "fit", fit("metric", "points.day", "points.y", "timeline.day")
    )
    zipped_sql = "arrays_zip(timeline.day, timeline.y, fit.yhat, fit.deviation)"
    return fitted_df.selectExpr(
        *keys, f"inline({zipped_sql}) AS (day, y, yhat, deviation)"
    )


def seasonal_forecast(series_df: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Fit a piecewise trend with yearly seasonality to each series.

    Returns the fitted values and a ``horizon``-week forecast, with an 80% prediction interval.
    """
    predictions_df = _seasonal_predictions(
        _build_timelines(series_df, horizon), [*SERIES_KEYS, "cohort_name"]
    )
    return _with_prediction_interval(predictions_df, F.col("yhat"), F.col("deviation"))


def backtest_folds(series_df: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Return one row per series and ``cutoff`` with the training ``points`` and the test ``timeline``.

    Cutoffs step back from the end of the series as long as the training window covers at least
    half of the series and at least three horizons.
    """
    horizon_days = 7 * horizon
    step_days = 7 * max(horizon, 4)
    min_cutoff = f"points[0].day + 7 * greatest({3 * horizon}, int(size(points) / 2))"
    max_cutoff = f"element_at(points, -1).day - {horizon_days}"
    return (
        _build_timelines(series_df, horizon)
        .filter(f"size(points) >= {2 * horizon + 4} AND {max_cutoff} >= {min_cutoff}")
        .selectExpr(
            *SERIES_KEYS,
            "points",
            f"explode(sequence({max_cutoff}, {min_cutoff}, -{step_days})) AS cut",
        )
        .selectExpr(
            *SERIES_KEYS,
            "date_from_unix_date(cut) AS cutoff",
            "filter(points, p -> p.day <= cut) AS points",
            f"filter(points, p -> p.day > cut AND p.day <= cut + {horizon_days}) AS timeline",
        )
        .filter("size(points) >= 2 AND size(timeline) >= 1")
    )


def linear_backtest(series_df: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Return the linear model's predictions (``yhat``) and the actual values (``y``) after each cutoff."""

    def sum_sql(term: str) -> str:
        return f"aggregate(points, 0D, (total, p) -> total + {term})"

    slope_sql = f"{sum_sql('(p.day - mid_day) * (p.y - mid_y)')} / {sum_sql('pow(p.day - mid_day, 2)')}"
    return (
        backtest_folds(series_df, horizon)
        .selectExpr(
            "*",
            *(
                f"{sum_sql(f'p.{axis}')} / size(points) AS mid_{axis}"
                for axis in ("day", "y")
            ),
        )
        .selectExpr("*", f"{slope_sql} AS slope")
        .selectExpr(
            *SERIES_KEYS, "cutoff", "mid_day", "mid_y", "slope", "inline(timeline)"
        )
        .withColumns(
            {
                "ds": F.date_from_unix_date("day"),
                "yhat": F.expr("mid_y + slope * (day - mid_day)"),
            }
        )
        .select(*SERIES_KEYS, "cutoff", "ds", "y", "yhat")
    )


def seasonal_backtest(series_df: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Backtest the ``seasonal_forecast`` model, refitting at each cutoff. Same schema as ``linear_backtest``."""
    predictions_df = _seasonal_predictions(
        backtest_folds(series_df, horizon), [*SERIES_KEYS, "cutoff"]
    )
    return predictions_df.select(
        *SERIES_KEYS, "cutoff", F.date_from_unix_date("day").alias("ds"), "y", "yhat"
    )


def backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute error metrics per series, pooled across folds. ``mape`` is a fraction, not a percentage."""
    abs_error = F.abs(F.col("y") - F.col("yhat"))
    return backtest_df.groupBy(*SERIES_KEYS).agg(
        F.count_distinct("cutoff").alias("n_folds"),
        F.count("*").alias("n_tested"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(abs_error / F.col("y")).alias("mape"),
    )


def build_chart_series(
    cohort_df: DataFrame, forecasts_df: DataFrame, metric: str = "avg_logins"
) -> DataFrame:
    """Combine each cohort's history and forecast for a mean metric, with an ``anchor`` point connecting the lines."""
    history_df = cohort_df.groupBy("cohort_id", F.col("week_start").alias("ds")).agg(
        F.lit("history").alias("kind"), exact_mean(MEAN_METRICS[metric]).alias("value")
    )
    future_df = forecasts_df.filter(
        (F.col("metric") == metric) & F.col("is_future")
    ).select(
        "cohort_id", "ds", F.lit("forecast").alias("kind"), F.col("yhat").alias("value")
    )
    return with_anchors(history_df.unionByName(future_df), ["cohort_id"]).select(
        "cohort_id", "kind", "ds", "value"
    )


def with_anchors(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Duplicate the last history point of each series that has a forecast, with ``kind`` set to ``anchor``."""
    window = Window.partitionBy(*keys)
    is_history = F.col("kind") == "history"
    is_anchor = (
        is_history
        & F.bool_or(~is_history).over(window)
        & (F.col("ds") == F.max(F.when(is_history, F.col("ds"))).over(window))
    )
    kinds = F.explode(F.expr("IF(joint, array(kind, 'anchor'), array(kind))"))
    return (
        points_df.withColumn("joint", is_anchor).withColumn("kind", kinds).drop("joint")
    )
