"""Cohort engagement time series and forecasts."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from studytide.errors import NoDataError
from studytide.jobs.forecasting import (
    build_forecast_charts,
    run_backtest,
    run_forecasts,
)
from studytide.models import forecasting
from studytide.models.forecasting import HORIZON_WEEKS
from studytide.operators.cohorts import weekly_engagement, with_cohort
from studytide.operators.series import clean_series, scored_cohort_weeks
from studytide.session import create_scratch_folder
from studytide.sources.dataset import Dataset
from studytide.sources.warehouse import FORECAST_TABLE, create_scratch_warehouse


def _load_cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return clean_series(
        scored_cohort_weeks(
            dataset["weekly_features"], dataset["students"], dataset["cohorts"]
        )
    )


def platform_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute platform-wide mean engagement and exact median dropout risk per week."""
    return weekly_engagement(Dataset(spark, data_dir)["weekly_features"])


def cohort_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned weekly series of the four metrics for each cohort with enough history to forecast."""
    return _load_cohort_series(spark, data_dir).drop("cohort_name")


def forecast_cohort_engagement(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Store and return cohort metric forecasts (piecewise trend, yearly seasonality) with 80% intervals."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset)
    run_forecasts(dataset, warehouse, create_scratch_folder(spark), horizon)
    return warehouse[FORECAST_TABLE].drop("run_no")


def forecast_linear_trend(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast each cohort metric with a linear trend and 80% prediction interval, as a reproducible baseline."""
    return forecasting.linear_forecast(
        _load_cohort_series(spark, data_dir), horizon
    ).drop("y")


def backtest_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's four-week forecast errors per cohort metric over rolling cut-offs."""
    return forecasting.backtest_errors(
        forecasting.linear_backtest(_load_cohort_series(spark, data_dir))
    )


def backtest_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal model over rolling cut-offs, returning predicted and actual values."""
    return run_backtest(
        _load_cohort_series(spark, data_dir), create_scratch_folder(spark)
    )


def seasonal_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal model's four-week errors per cohort metric for comparison with the linear baseline."""
    return forecasting.backtest_errors(
        forecasting.seasonal_backtest(_load_cohort_series(spark, data_dir))
    )


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each cohort's observed and forecast logins into one continuous chart series."""
    dataset = Dataset(spark, data_dir)
    observed = with_cohort(dataset["weekly_features"], dataset["students"])
    chart = forecasting.build_chart_series(
        observed, forecasting.linear_forecast(_load_cohort_series(spark, data_dir))
    )
    return chart.join(dataset["cohorts"].select("cohort_id"), "cohort_id")


def stored_forecast_charts(
    spark: SparkSession,
    data_dir: str,
    cohort_id: int | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Build chart series per cohort and metric: observed weeks, then the stored forecast and its interval."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset)
    with suppress(NoDataError):
        run_forecasts(dataset, warehouse, create_scratch_folder(spark))
    return build_forecast_charts(dataset, warehouse, cohort_id, metric)
