"""Forecast engagement per cohort and keep the forecast table up to date."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.errors import NoDataError
from studytide.models.forecasting import (
    HORIZON_WEEKS,
    backtest_errors,
    seasonal_backtest,
    seasonal_forecast,
    with_anchors,
)
from studytide.operators.cohorts import METRICS, weekly_engagement, with_cohort
from studytide.operators.listings import apply_filters
from studytide.operators.series import (
    SERIES_KEYS,
    clean_series,
    scored_cohort_weeks,
    skipped_series,
)
from studytide.session import checkpoint, run_concurrently
from studytide.sources.reports import write_report
from studytide.sources.warehouse import FORECAST_TABLE, TableSource, Warehouse

log = logging.getLogger(__name__)


def save_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, run_no: int | None = None
) -> None:
    """Overwrite all stored rows for the cohorts in ``forecasts``, leaving other cohorts unchanged."""
    table = warehouse.table(FORECAST_TABLE)
    table.create_if_absent()
    table.upsert(forecasts.withColumn("run_no", F.lit(run_no)))


def read_forecasts(
    warehouse: Warehouse,
    cohort_id: int | None = None,
    metric: str | None = None,
    *,
    future_only: bool = True,
) -> DataFrame:
    """Return stored forecasts ordered by cohort, metric and date. Filters set to ``None`` are ignored."""
    filters = {
        "cohort_id": cohort_id,
        "metric": metric,
        "is_future": future_only or None,
    }
    return apply_filters(warehouse[FORECAST_TABLE], **filters).orderBy(
        *SERIES_KEYS, "ds"
    )


def build_forecast_charts(
    tables: TableSource,
    warehouse: Warehouse,
    cohort_id: int | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return the ``observed`` history, stored forecast and prediction interval per cohort and metric.

    ``kind`` distinguishes history from forecast rows. No model is fitted, so a series without a stored
    forecast has only history rows. Filters set to ``None`` are ignored.
    """
    students, cohorts = (
        apply_filters(tables[name], cohort_id=cohort_id)
        for name in ("students", "cohorts")
    )
    weekly_df = weekly_engagement(
        with_cohort(tables["weekly_features"], students), ["cohort_id"]
    )
    matched_df = weekly_df.join(cohorts, "cohort_id", "left_semi").withColumnRenamed(
        "week_start", "ds"
    )
    history_df = matched_df.unpivot(
        ["cohort_id", "ds"], list(METRICS), "metric", "observed"
    )
    forecasts = apply_filters(
        warehouse[FORECAST_TABLE], cohort_id=cohort_id, is_future=True
    )
    forecast_cols = ["yhat", "yhat_lower", "yhat_upper"]
    future_df = forecasts.join(cohorts, "cohort_id", "left_semi").select(
        *SERIES_KEYS, "ds", *forecast_cols
    )
    chart_df = history_df.withColumn("kind", F.lit("history")).unionByName(
        future_df.withColumn("kind", F.lit("forecast")), allowMissingColumns=True
    )
    return with_anchors(apply_filters(chart_df, metric=metric), SERIES_KEYS).select(
        *SERIES_KEYS, "kind", "ds", "observed", *forecast_cols
    )


def run_backtest(
    series: DataFrame, output_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Backtest the seasonal model, write error metrics per series and return the backtest predictions."""
    backtest_df = checkpoint(seasonal_backtest(series, horizon))
    summary = {"horizon_weeks": horizon}
    write_report(
        series.sparkSession,
        f"{output_dir}/backtest",
        summary,
        {"errors": backtest_errors(backtest_df)},
    )
    return backtest_df


def run_forecasts(
    tables: TableSource,
    warehouse: Warehouse,
    output_dir: str,
    horizon: int = HORIZON_WEEKS,
    *,
    backtest: bool = False,
) -> DataFrame:
    """Forecast all series, write a report of forecasts and skipped series, and upsert the forecasts by cohort."""
    spark = warehouse.spark
    cohorts = tables["cohorts"]
    if cohorts.isEmpty():
        raise NoDataError("There are no cohorts to forecast.")
    weekly_df = checkpoint(
        scored_cohort_weeks(tables["weekly_features"], tables["students"], cohorts)
    )
    series = clean_series(weekly_df)
    skipped_df = skipped_series(weekly_df, cohorts)
    forecasts = checkpoint(seasonal_forecast(series, horizon))
    forecast_counts = forecasts.agg(
        F.count_distinct("cohort_id").alias("cohorts"),
        F.size(F.collect_set("metric")).alias("metrics"),
        F.size(F.collect_set(F.when(F.col("is_future"), F.col("ds")))).alias(
            "future_weeks"
        ),
        F.count("*").alias("rows"),
    )
    skipped_counts = skipped_df.selectExpr(
        "count_if(metric IS NULL) AS skipped_cohorts", "count(metric) AS skipped_series"
    )
    counts = run_concurrently(spark, forecast_counts.first, skipped_counts.first)
    summary = {"horizon_weeks": horizon, **counts[0].asDict(), **counts[1].asDict()}
    if summary["skipped_cohorts"] or summary["skipped_series"]:
        log.warning(
            "Too short to forecast: %(skipped_cohorts)d cohorts, %(skipped_series)d series.",
            summary,
        )
    if not summary["rows"]:
        raise NoDataError("No cohort has enough scored weeks to forecast.")

    write_tasks = [
        lambda: write_report(
            spark,
            f"{output_dir}/forecast",
            summary,
            {"forecasts": forecasts, "skipped": skipped_df},
        ),
        lambda: save_forecasts(warehouse, forecasts),
    ]
    if backtest:
        write_tasks.append(lambda: run_backtest(series, output_dir, horizon))
    run_concurrently(spark, *write_tasks)
    log.info(
        "Forecast %(metrics)d metrics of %(cohorts)d cohorts: %(future_weeks)d weeks, %(rows)d rows.",
        summary,
    )
    return forecasts
