"""Tests for the seasonal model, its accuracy on held-out weeks and the forecast table."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.errors import NoDataError
from studytide.jobs.forecasting import read_forecasts, run_forecasts, save_forecasts
from studytide.kernels.seasonal import fit_predict
from studytide.plans import forecasts, forecasts_sql
from studytide.sources.dataset import Dataset
from studytide.sources.reports import read_report_table, read_summary
from tests.comparing import assert_same_rows, run_sql, to_pandas

SERIES_KEY_COLUMNS = ["cohort_id", "metric"]


def test_model_recovers_trend_and_seasonality():
    days = np.arange(0, 7 * 134, 7)
    signal = 10 + days / 400 + 2 * np.sin(2 * np.pi * days / 365.25)
    observed = signal + np.random.default_rng(0).normal(0, 0.2, len(days))
    predicted, std_dev = fit_predict(days[:130], observed[:130], days[130:], 0.05, 10.0)
    assert predicted == pytest.approx(signal[130:], abs=0.3)
    assert std_dev == pytest.approx(0.2, abs=0.08)


@pytest.mark.parametrize("values", [[3.0] * 6, [1e-4, 1e6], [1, 9, 1, 9, 1, 9, 1]])
def test_model_handles_degenerate_series(values):
    days = 7 * np.arange(len(values)) ** 2
    values = np.array(values, float)
    predicted, std_dev = fit_predict(
        days, values, np.append(days, days[-1] + 7), 0.1, 10.0
    )
    assert np.isfinite(predicted).all() and (std_dev >= 0).all()
    assert ((predicted[:-1] - values) ** 2).sum() <= (
        (values.mean() - values) ** 2
    ).sum() + 1e-12


def test_forecasts_fit_history_with_expected_interval_coverage(spark, given_dir):
    result = forecasts.forecast_cohort_engagement(spark, given_dir).toArrow()
    columns = [*SERIES_KEY_COLUMNS, "ds", "cohort_name", "is_future"]
    assert_same_rows(
        result.select(columns),
        run_sql(forecasts_sql.LINEAR_FORECAST, given_dir).select(columns),
    )
    rows = to_pandas(result)
    assert rows.yhat.between(rows.yhat_lower, rows.yhat_upper).all()
    assert (rows.y.isna() == rows.is_future).all()
    history = rows.dropna(subset="y")
    assert 0.75 < history.y.between(history.yhat_lower, history.yhat_upper).mean() < 0.9
    for _, series in history.groupby(SERIES_KEY_COLUMNS):
        assert ((series.y - series.yhat) ** 2).sum() <= (
            (series.y - series.y.mean()) ** 2
        ).sum() + 1e-12


def test_backtest_outperforms_naive_baseline(spark, given_dir):
    backtest = to_pandas(forecasts.backtest_seasonal_forecast(spark, given_dir))
    assert (
        (backtest.ds > backtest.cutoff)
        & (backtest.ds <= backtest.cutoff + timedelta(28))
    ).all()
    mae_sql = f"""SELECT avg(abs(t.y - yhat)) AS model, avg(abs(t.y - s.y)) AS naive
        FROM tested t ASOF JOIN ({forecasts_sql.METRIC_SERIES}) s
            ON s.cohort_id = t.cohort_id AND s.metric = t.metric AND s.ds <= t.cutoff
        GROUP BY t.metric"""
    mae_by_metric = to_pandas(run_sql(mae_sql, given_dir, tested=backtest))
    assert len(mae_by_metric) == 4 and (mae_by_metric.model < mae_by_metric.naive).all()
    assert len(backtest) == sum(
        run_sql(forecasts_sql.LINEAR_BACKTEST, given_dir)["n_tested"].to_pylist()
    )


def test_job_reports_forecast_and_skipped_counts(spark, odd, warehouse, tmp_path):
    tables = {name: odd[name] for name in ("cohorts", "students")}
    tables["weekly_features"] = odd["weekly_features"].withColumn(
        "quiz_pass_rate", F.lit(0)
    )
    forecast_rows = to_pandas(
        run_forecasts(tables, warehouse, str(tmp_path), horizon=2, backtest=True)
    )
    summary = read_summary(spark, str(tmp_path / "forecast"))
    assert (forecast_rows.groupby(SERIES_KEY_COLUMNS).is_future.sum() == 2).all()
    assert (summary["rows"], summary["metrics"]) == (len(forecast_rows), 3)
    assert (
        summary["cohorts"]
        == summary["skipped_series"]
        == odd["cohorts"].count() - summary["skipped_cohorts"]
    )
    assert read_forecasts(warehouse, future_only=False).count() == len(forecast_rows)
    errors = to_pandas(read_report_table(spark, str(tmp_path / "backtest"), "errors"))
    assert len(errors) and (errors.mae <= errors.rmse + 1e-12).all()


def test_job_fails_without_cohorts_or_sufficient_history(
    spark, odd, empty_dir, warehouse, tmp_path
):
    empty_dataset = Dataset(spark, empty_dir)
    with pytest.raises(NoDataError, match="no cohorts"):
        run_forecasts(empty_dataset, warehouse, str(tmp_path))
    tables = {
        "cohorts": odd["cohorts"],
        "students": odd["students"],
        "weekly_features": empty_dataset["weekly_features"],
    }
    with pytest.raises(NoDataError, match="enough scored weeks"):
        run_forecasts(tables, warehouse, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_save_forecasts_overwrites_only_cohorts_in_run(spark, odd_dir, warehouse):
    save_forecasts(warehouse, forecasts.forecast_linear_trend(spark, odd_dir), 1)
    other_cohorts_df = read_forecasts(warehouse, future_only=False).where(
        "cohort_id <> 1"
    )
    second_run_df = read_forecasts(warehouse, cohort_id=1, metric="avg_logins")
    assert second_run_df.count() == 4
    for _ in range(2):
        save_forecasts(warehouse, second_run_df, 2)
    expected_df = other_cohorts_df.unionByName(
        second_run_df.withColumn("run_no", F.lit(2))
    )
    assert_same_rows(read_forecasts(warehouse, future_only=False), expected_df)
