"""Pipelines for dropout risk scoring and the labels, alerts and summaries derived from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import LABEL, STUDENT_WEEK
from studytide.functions.risk import DEFAULT_THRESHOLD, risk_label
from studytide.jobs import records, scoring
from studytide.jobs.project import Project
from studytide.jobs.training import train_dropout
from studytide.jobs.updating import update_platform
from studytide.models.dropout import DropoutModel
from studytide.models.training import Search
from studytide.operators import predictions
from studytide.plans.modelling import load_stored_features, train_and_reload
from studytide.session import checkpoint, run_concurrently, create_scratch_folder
from studytide.sources.dataset import Dataset
from studytide.sources.warehouse import Warehouse, create_scratch_warehouse

ALERT_COLUMNS = (
    "prediction_id",
    "student_id",
    "alert_type",
    "severity",
    "message",
    "triggered_at",
)


def prepare_scoring_inputs(
    dataset: Dataset, search: Search, *tables: str
) -> tuple[DataFrame, DropoutModel, Warehouse]:
    """Return the features, a model trained on them and a scratch warehouse with writable copies of ``tables``."""
    (model, features), warehouse = run_concurrently(
        dataset.spark,
        lambda: train_and_reload(dataset, search),
        lambda: create_scratch_warehouse(dataset.spark, dataset, *tables),
    )
    return features.rows, model, warehouse


def score_latest_week(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Score the latest week, write its predictions, weekly risk and alerts, and return the scores."""
    inputs = prepare_scoring_inputs(
        Dataset(spark, data_dir), search, "weekly_features", "predictions", "alerts"
    )
    output_columns = [
        "dropout_prob",
        "threshold",
        "risk_label",
        "alert_severity",
        "model_version",
    ]
    return scoring.score_week(*inputs).select(*STUDENT_WEEK, *output_columns)


def score_students_with_snapshot(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Score each student's most recent week and store the prediction with its feature snapshot."""
    return scoring.score_latest(
        *prepare_scoring_inputs(Dataset(spark, data_dir), search, "predictions")
    )


def backfill_risk_scores(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Rescore every stored week with one model to fill gaps in risk history; return old and new scores."""
    dataset = Dataset(spark, data_dir)
    features_df, model, warehouse = prepare_scoring_inputs(
        dataset, search, "weekly_features"
    )
    scoring.backfill_risk(features_df, model, warehouse)
    score = F.col("dropout_risk_score").cast("double")
    join_keys = list(STUDENT_WEEK)
    return (
        dataset["weekly_features"]
        .select(*join_keys, score.alias("previous_score"))
        .join(features_df.select(*join_keys, LABEL), join_keys)
        .join(
            warehouse["weekly_features"].select(
                *join_keys, score.alias("dropout_prob")
            ),
            join_keys,
        )
        .withColumn("threshold", F.lit(model.threshold))
        .withColumn("risk_label", risk_label("dropout_prob", model.threshold))
    )


def weekly_platform_update(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Merge weekly event aggregates into the platform and score them with a model trained on its history."""
    dataset = Dataset(spark, data_dir)
    project = Project(spark, create_scratch_folder(spark))
    table_names = ("cohorts", "students", "weekly_features", "predictions", "alerts")
    copy_actions = (
        partial(project.warehouse.table(name).replace, dataset[name])
        for name in table_names
    )
    run_concurrently(
        spark,
        partial(
            train_dropout, load_stored_features(dataset), project.dropout_dir, search
        ),
        *copy_actions
    )
    output_columns = [
        "merge_action",
        "login_count_trend4",
        "avg_score_delta",
        LABEL,
        "dropout_prob",
        "threshold",
        "risk_label",
    ]
    return update_platform(project, dataset["lms_events"]).select(
        *STUDENT_WEEK, *output_columns, "alert_severity"
    )


def relabel_predictions(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recompute the risk label of every stored prediction using ``threshold`` and flag the changes."""
    return predictions.relabel(Dataset(spark, data_dir)["predictions"], threshold)


def generate_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create alerts for the high and critical predictions of the most recently scored week."""
    dataset = Dataset(spark, data_dir)
    latest_week_df = predictions.latest_week_predictions(dataset["predictions"])
    return records.create_alerts(
        create_scratch_warehouse(spark, dataset, "alerts"), latest_week_df, "recent"
    ).select(*ALERT_COLUMNS)


def update_weekly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each student-week's risk score from its latest prediction, if any, and return all scores."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset, "weekly_features")
    scores_df = checkpoint(predictions.weekly_risk(dataset["predictions"]))
    records.update_risk(warehouse, scores_df)
    updated_keys_df = scores_df.select(*STUDENT_WEEK, F.lit(True).alias("updated"))
    weekly_df = (
        warehouse["weekly_features"]
        .join(updated_keys_df, list(STUDENT_WEEK), "left")
        .fillna({"updated": False})
    )
    return weekly_df.select(*STUDENT_WEEK, "dropout_risk_score", "updated")


def current_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of students at each of the four risk levels, by latest prediction."""
    dataset = Dataset(spark, data_dir)
    return predictions.risk_distribution(
        predictions.with_latest_risk(dataset["students"], dataset["predictions"])
    )
